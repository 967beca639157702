"""Seeded sample data: linked companies and contacts, generated in parallel.

Every value is drawn from a hash of the seed, the row index and a per-column salt,
so the same parameters give the same rows whatever the partitioning.  Contacts are
assigned uniformly to the generated companies by an equi-join on the drawn company
index, and take its name and domain, so every email domain names one company.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.functions.text import derive_domain, derive_email
from tablesync.operators.joins import fits

# Industry codes the sample loader draws from (45 valid CRM industry codes).
INDUSTRIES = [
    "ACCOUNTING", "AIRLINES_AVIATION", "ALTERNATIVE_MEDICINE", "ANIMATION",
    "APPAREL_FASHION", "ARCHITECTURE_PLANNING", "ARTS_AND_CRAFTS", "AUTOMOTIVE",
    "AVIATION_AEROSPACE", "BANKING", "BIOTECHNOLOGY", "BROADCAST_MEDIA",
    "BUILDING_MATERIALS", "BUSINESS_SUPPLIES_AND_EQUIPMENT", "CAPITAL_MARKETS",
    "CHEMICALS", "CIVIC_SOCIAL_ORGANIZATION", "CIVIL_ENGINEERING",
    "COMMERCIAL_REAL_ESTATE", "COMPUTER_NETWORK_SECURITY", "COMPUTER_GAMES",
    "COMPUTER_HARDWARE", "COMPUTER_NETWORKING", "COMPUTER_SOFTWARE", "INTERNET",
    "CONSTRUCTION", "CONSUMER_ELECTRONICS", "CONSUMER_GOODS", "CONSUMER_SERVICES",
    "COSMETICS", "DESIGN", "EDUCATION_MANAGEMENT", "E_LEARNING",
    "ELECTRICAL_ELECTRONIC_MANUFACTURING", "ENTERTAINMENT", "ENVIRONMENTAL_SERVICES",
    "EVENTS_SERVICES", "FACILITIES_SERVICES", "FINANCIAL_SERVICES", "FOOD_BEVERAGES",
    "FOOD_PRODUCTION", "FUND_RAISING", "INFORMATION_TECHNOLOGY_AND_SERVICES",
    "MARKETING_AND_ADVERTISING", "DEFENSE_SPACE",
]

# Job titles the sample loader draws from.
JOB_TITLES = [
    "Sales Manager", "Marketing Director", "CEO", "CTO", "VP of Sales",
    "Product Manager", "Business Analyst", "Account Executive",
    "Customer Success Manager", "Operations Manager",
]

# Invented word stock for names and places.
_NAME_PARTS = ["Oak", "Birch", "Stone", "River", "Maple", "Iron", "Silver", "North", "Cedar", "Bright",
               "Harbor", "Summit", "Willow", "Falcon", "Granite", "Meadow"]
_NAME_TAILS = ["field", "works", "point", "bridge", "gate", "wood", "ridge", "line", "vale", "crest"]
_COMPANY_FORMS = ["Inc.", "LLC", "Ltd.", "Group", "& Co.", "GmbH", "Partners", "Holdings"]
_FIRST = ["Ann", "Bram", "Cleo", "Dara", "Eli", "Fay", "Gus", "Hana", "Ivo", "Jun", "Kai", "Lena", "Milo",
          "Nia", "Otto", "Pia", "Quin", "Rhea", "Sami", "Tova"]
_LAST = ["Lee", "Brennick", "Eastfield", "Ellery", "Marsh", "Okafor", "Lindqvist", "Moreau", "Tanaka",
         "Novak", "Castillo", "Hughes", "Ibarra", "Kowalski", "Nakamura", "Olsen"]
_CITY_PARTS = ["Port", "New", "East", "West", "Lake", "Fort", "Glen", "Mount"]
_CITY_TAILS = ["Ashen", "Haven", "Brook", "Ford", "Holm", "Mere", "Wick", "Dale"]
_COUNTRIES = ["Estmark", "Norvale", "Lundoria", "Caldera", "Veridia", "Ostland", "Marisca", "Tamaran"]


def _draw(seed: int, index: Column, salt: str, words: list[str]) -> Column:
    """A word chosen by a hash of seed, index and salt (1-based ``element_at``)."""
    h = F.xxhash64(F.lit(seed), index, F.lit(salt))
    return F.element_at(F.array(*[F.lit(w) for w in words]), (F.pmod(h, F.lit(len(words))) + 1).cast("int"))


def _digits(seed: int, index: Column, salt: str, n: int) -> Column:
    h = F.pmod(F.xxhash64(F.lit(seed), index, F.lit(salt)), F.lit(10**n))
    return F.lpad(h.cast("string"), n, "0")


def generate_companies(spark: SparkSession, n: int = 3, seed: int = 0, partitions: int | None = None) -> DataFrame:
    """``n`` companies: name, domain from name and index, industry, city, country."""
    i = F.col("company_index")
    name = F.concat(
        _draw(seed, i, "name1", _NAME_PARTS), F.lit("-"), _draw(seed, i, "name2", _NAME_PARTS),
        _draw(seed, i, "tail", _NAME_TAILS), F.lit(", "), _draw(seed, i, "form", _COMPANY_FORMS),
    )
    base = spark.range(0, n, 1, partitions).withColumnRenamed("id", "company_index").withColumn("name", name)
    return base.select(
        "company_index",
        "name",
        derive_domain(F.col("name"), i).alias("domain"),
        _draw(seed, i, "industry", INDUSTRIES).alias("industry"),
        F.concat(_draw(seed, i, "city1", _CITY_PARTS), F.lit(" "), _draw(seed, i, "city2", _CITY_TAILS)).alias("city"),
        _draw(seed, i, "country", _COUNTRIES).alias("country"),
    )


def generate_linked_contacts(
    spark: SparkSession, n: int, companies: DataFrame, n_companies: int, seed: int = 0,
    max_broadcast_rows: int | None = None, partitions: int | None = None,
) -> DataFrame:
    """``n`` contacts, each assigned uniformly to one of ``n_companies`` generated companies,
    carrying its name and its domain in the email."""
    i = F.col("contact_index")
    base = spark.range(0, n, 1, partitions).withColumnRenamed("id", "contact_index").select(
        "contact_index",
        _draw(seed, i, "first", _FIRST).alias("firstname"),
        _draw(seed, i, "last", _LAST).alias("lastname"),
        F.concat(F.lit("+1 ("), _digits(seed, i, "area", 3), F.lit(") 555-"), _digits(seed, i, "line", 4)).alias("phone"),
        _draw(seed, i, "title", JOB_TITLES).alias("jobtitle"),
    )
    if n_companies > 0:
        pick = F.pmod(F.xxhash64(F.lit(seed), i, F.lit("company")), F.lit(n_companies))
        comp = companies.select(F.col("company_index").alias("_pick"), F.col("name").alias("company"), F.col("domain").alias("_domain"))
        if fits(comp, n_companies, max_broadcast_rows):
            comp = F.broadcast(comp)
        linked = base.withColumn("_pick", pick).join(comp, "_pick", "inner")
    else:
        invented = generate_companies(spark, 1, seed + 1).select("name", "domain").first()
        linked = base.withColumn("company", F.lit(invented["name"])).withColumn("_domain", F.lit(invented["domain"]))
    return linked.select(
        "contact_index",
        "firstname",
        "lastname",
        derive_email(F.col("firstname"), F.col("lastname"), i, F.col("_domain")).alias("email"),
        "phone",
        "jobtitle",
        "company",
    )
