"""What the entity tables overwrite: past values of records, and gains and losses over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablesync.operators.sequences import with_neighbour
from tablesync.spec import ObjectSpec


def validity_periods(changes: DataFrame, spec: ObjectSpec, arrival: str = "ingest_seq") -> DataFrame:
    """From when to when each record had which values.

    A version that repeats the values of the one before opens no period of its own.  Of versions
    with one time the first to arrive counts, and versions without a time are left out.
    """
    values = F.struct(*spec.text_columns)
    versions = changes.where("modified_at IS NOT NULL").groupBy(spec.key, F.col("modified_at").alias("valid_from"))
    versions = versions.agg(F.min_by(values, arrival).alias("now"))
    changed = with_neighbour(versions, spec.key, "valid_from", F.col("now"), "before").where(~F.col("now").eqNullSafe(F.col("before")))
    periods = with_neighbour(changed.drop("before"), spec.key, "valid_from", F.struct("valid_from"), "next", following=True)
    return periods.select(spec.key, "valid_from", F.col("next.valid_from").alias("valid_to"), "now.*")


def account_growth(contacts: DataFrame, links: DataFrame, key: str = "id") -> DataFrame:
    """Contacts gained and lost per company and month, and how many it has by then.

    ``contacts`` has one row per id, deleted ones too, and ``links`` the company of each by domain
    and by name; contacts without a company count for the company ''.  A contact without a creation
    time, or deleted at an unknown time, is left out.
    """
    company = F.coalesce("by_domain", "by_name", F.lit(""))
    own = contacts.select(key, "created_at", F.coalesce("is_deleted", F.lit(False)).alias("gone"), "deleted_at")
    own = own.where("created_at IS NOT NULL AND (NOT gone OR deleted_at IS NOT NULL)").join(links.select(key, company.alias("company_id")), key)
    gained = F.struct(F.col("created_at").alias("at"), F.lit(1).alias("gained"), F.lit(0).alias("lost"))
    lost = F.struct(F.col("deleted_at").alias("at"), F.lit(0).alias("gained"), F.lit(1).alias("lost"))
    events = own.select("company_id", F.explode(F.when(F.col("gone"), F.array(gained, lost)).otherwise(F.array(gained))).alias("e"))
    months = events.groupBy("company_id", F.trunc(F.col("e.at").cast("date"), "month").alias("month")).agg(F.sum("e.gained").alias("gained"), F.sum("e.lost").alias("lost"))
    so_far = Window.partitionBy("company_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return months.withColumn("total", F.sum(F.col("gained") - F.col("lost")).over(so_far))


def page_completeness(pages: DataFrame) -> DataFrame:
    """Per landing batch, whether as many records arrived as the source announced.

    ``pages`` holds parsed pages: page_seq, batch_id, the number of records (null for a bad page), the
    total that the page states, and whether another page follows.  The last page of each search
    announces its total.  Only these numbers are shuffled, never the pages' bodies.
    """
    once = pages.groupBy("page_seq").agg(*(F.first(c).alias(c) for c in ("batch_id", "n_records", "page_total", "has_next")))
    good = F.col("n_records").isNotNull()
    sums = once.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("pages"), F.count_if(~good).alias("bad_pages"), F.coalesce(F.sum("n_records"), F.lit(0)).cast("bigint").alias("records"),
        F.coalesce(F.sum(F.when(good & ~F.col("has_next"), F.col("page_total"))), F.lit(0)).alias("announced"),
    )
    return sums.withColumn("complete", (F.col("bad_pages") == 0) & (F.col("records") == F.col("announced")))
