"""Sample-data jobs: linked companies and contacts, and their upload payloads.

The folder's entity tables are read only for their columns' names and types, which the
samples take over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.operators import generate as gen
from tablesync.operators.export import compact_properties, export_batches
from tablesync.session import new_work_folder
from tablesync.spec import COMPANIES, CONTACTS, ObjectSpec


def _shape(df: DataFrame, spark: SparkSession, folder: str, spec: ObjectSpec, index: str) -> DataFrame:
    """Generated values in the names and types that the stored entity table has."""
    stored = {f.name.lower(): f for f in spark.read.parquet(f"{folder.rstrip('/')}/{spec.object_type}.parquet").schema}
    return df.select(index, *(F.col(c).cast(stored[c].dataType).alias(stored[c].name) for c in df.columns if c != index))


def generate_companies(spark: SparkSession, folder: str, n: int = 3, seed: int = 0) -> DataFrame:
    """``n`` sample companies."""
    return _shape(gen.generate_companies(spark, n, seed), spark, folder, COMPANIES, "company_index")


def generate_linked_contacts(spark: SparkSession, folder: str, n: int = 5, n_companies: int = 3, seed: int = 0) -> DataFrame:
    """``n`` sample contacts linked to ``n_companies`` generated companies."""
    companies = gen.generate_companies(spark, n_companies, seed)
    return _shape(gen.generate_linked_contacts(spark, n, companies, n_companies, seed), spark, folder, CONTACTS, "contact_index")


def sample_data_load(
    spark: SparkSession, folder: str, num_contacts: int = 5, num_companies: int = 3, seed: int = 0,
    out: str | None = None,
) -> DataFrame:
    """Generate linked companies and contacts, export them as payloads of at most 100
    records (companies first), and summarise requested against exported.  The payloads go to
    the new folder ``out``, by default one under the work folder."""
    out = out or new_work_folder(spark, "sample-load")
    companies = generate_companies(spark, folder, num_companies, seed)
    comp_payloads = export_batches(compact_properties(companies, COMPANIES, key="company_index"), f"{out}/companies", index="company_index")
    contacts = generate_linked_contacts(spark, folder, num_contacts, num_companies, seed)
    cont_payloads = export_batches(compact_properties(contacts, CONTACTS, key="contact_index"), f"{out}/contacts", index="contact_index")
    parts = []
    for name, requested, payloads in (
        ("companies", num_companies, comp_payloads),
        ("contacts", num_contacts, cont_payloads),
    ):
        parts.append(
            payloads.agg(
                F.lit(name).alias("object_type"),
                F.lit(requested).cast("bigint").alias("requested"),
                F.coalesce(F.sum("n_inputs"), F.lit(0)).cast("bigint").alias("exported"),
                F.count(F.lit(1)).alias("payloads"),
            )
        )
    return parts[0].unionByName(parts[1])
