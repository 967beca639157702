"""Jobs over the landed history: storing it by day, past values, account growth, completeness.

Each job has beside it a DuckDB statement of what it returns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.operators import analytics, history
from tablesync.operators.dedup import collapse_duplicates
from tablesync.operators.tombstones import active_rows
from tablesync.plans import context
from tablesync.plans.sql_text import CURRENT_COMPANIES, DISTINCT_FEED, DISTINCT_PAGE_RECORDS, FEED_RECORDS, collapsed, norm
from tablesync.sources.landed import flatten_feed, parse_pages
from tablesync.sources.landing_store import LandingStore
from tablesync.spec import COMPANIES, CONTACTS

#: The store of the sample data takes what landed before this time in a first run.
FIRST_LANDING = "2024-03-31 00:00:00 UTC"


def land_new_changes(spark: SparkSession, folder: str, first_until: str = FIRST_LANDING) -> DataFrame:
    """Store the landed changes in two runs; per object and modified day, the records held and those the second run added."""
    store, source = LandingStore(context.warehouse(spark, folder, ())), context.source(spark, folder)
    parts = []
    for spec in (CONTACTS, COMPANIES):
        store.land(source, spec, first_until)
        run = store.land(source, spec)
        days = store.records(spec).groupBy("modified_day").agg(F.count(F.lit(1)).alias("records"), F.count_if(F.col("run") == run).alias("added"))
        parts.append(days.select(F.lit(spec.object_type).alias("object_type"), "modified_day", "records", "added"))
    return parts[0].unionByName(parts[1])


LAND_NEW_CHANGES_SQL = f"""
SELECT object_type, coalesce(strftime(modified_at, '%Y-%m-%d'), 'none') AS modified_day, count(*) AS records,
       count(*) FILTER (WHERE landed_at >= TIMESTAMPTZ '2024-03-31 00:00:00+00') AS added
FROM (SELECT 'contacts' AS object_type, landed_at, modified_at FROM ({DISTINCT_FEED})
      UNION ALL SELECT 'companies', landed_at, modified_at FROM ({DISTINCT_PAGE_RECORDS}))
GROUP BY 1, 2
"""


def contact_history(spark: SparkSession, folder: str) -> DataFrame:
    """What each contact's properties were, and from when to when."""
    return history.validity_periods(flatten_feed(context.source(spark, folder).contact_feed(), CONTACTS), CONTACTS)


_TEXT = ", ".join(CONTACTS.text_columns)
CONTACT_HISTORY_SQL = f"""
WITH v AS (SELECT id, modified_at, row({_TEXT}) AS now, {_TEXT} FROM ({FEED_RECORDS}) WHERE modified_at IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY id, modified_at ORDER BY ingest_seq) = 1),
     c AS (SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY id ORDER BY modified_at) = 1
           OR now IS DISTINCT FROM lag(now) OVER (PARTITION BY id ORDER BY modified_at))
SELECT id, modified_at AS valid_from, lead(modified_at) OVER (PARTITION BY id ORDER BY modified_at) AS valid_to, {_TEXT} FROM c
"""


def account_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Contacts gained and lost per company and month, with the running total."""
    contacts = collapse_duplicates(context.contacts(spark, folder))
    companies = active_rows(collapse_duplicates(context.companies(spark, folder)))
    return history.account_growth(contacts, analytics.contact_company_match(contacts, companies))


ACCOUNT_GROWTH_SQL = f"""
WITH d AS (SELECT {norm('domain')} AS k, min(id) AS cid FROM ({CURRENT_COMPANIES}) GROUP BY 1),
     n AS (SELECT {norm('name')} AS k, min(id) AS cid FROM ({CURRENT_COMPANIES}) GROUP BY 1),
     c AS (SELECT *, CASE WHEN contains(email, '@') THEN {norm("regexp_extract(email, '@([^@]*)$', 1)")} END AS dk, {norm('company')} AS nk
           FROM ({collapsed(CONTACTS, 'contacts')})
           WHERE created_at IS NOT NULL AND (is_deleted IS DISTINCT FROM true OR deleted_at IS NOT NULL)),
     x AS (SELECT coalesce(d.cid, n.cid, '') AS company_id, c.* FROM c LEFT JOIN d ON dk = d.k LEFT JOIN n ON nk = n.k),
     e AS (SELECT company_id, created_at AS day, 1 AS g, 0 AS l FROM x UNION ALL SELECT company_id, deleted_at, 0, 1 FROM x WHERE is_deleted)
SELECT company_id, CAST(date_trunc('month', day) AS DATE) AS month, CAST(sum(g) AS BIGINT) AS gained, CAST(sum(l) AS BIGINT) AS lost,
       CAST(sum(sum(g) - sum(l)) OVER (PARTITION BY company_id ORDER BY date_trunc('month', day)) AS BIGINT) AS total
FROM e GROUP BY company_id, date_trunc('month', day)
"""


def page_completeness_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per landing batch, whether all company changes that the source announced arrived."""
    return history.page_completeness(parse_pages(context.source(spark, folder).company_pages()).select(
        "page_seq", "batch_id", F.when(F.col("results").isNotNull(), F.size("results")).alias("n_records"), "page_total", "has_next"
    ))


PAGE_COMPLETENESS_AUDIT_SQL = """
WITH p AS (SELECT DISTINCT page_seq, batch_id, CASE WHEN json_valid(body) THEN body END AS j FROM company_pages),
     q AS (SELECT batch_id, json_type(j, '$.results') = 'ARRAY' AS good, json_array_length(j, '$.results') AS n,
                  coalesce(TRY_CAST(j ->> '$.total' AS BIGINT), 0) AS total, coalesce(json_type(j, '$.paging.next'), 'NULL') = 'NULL' AS last FROM p)
SELECT batch_id, count(*) AS pages, count(*) FILTER (WHERE good IS NOT true) AS bad_pages,
       CAST(coalesce(sum(n) FILTER (WHERE good), 0) AS BIGINT) AS records, CAST(coalesce(sum(total) FILTER (WHERE good AND last), 0) AS BIGINT) AS announced,
       bad_pages = 0 AND records = announced AS complete
FROM q GROUP BY batch_id
"""
