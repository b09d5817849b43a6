"""Company contacts, and clusters of companies with shared contacts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.functions.text import normalize_text
from tradelens.operators.graph import connected_components
from tradelens.operators.grouping import distinct_normalized
from tradelens.operators.joins import join_any_key, skew_join
from tradelens.sources.extract import Extract

CONTACT_COLUMNS = ("primary_contact_person_id", "alternate_contact_person_id")


def contact_directory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return all employees and company contacts with their personal and company phone and fax numbers.

    For employees, the company numbers are their own. Entries are deduplicated ignoring case and padding.
    """
    extract = Extract(spark, source_dir)
    people = extract["people"]
    company_numbers = [
        F.col("phone_number").alias("company_phone"),
        F.col("fax_number").alias("company_fax"),
    ]
    employees = people.filter("is_employee").select(
        "full_name", "fax_number", "phone_number", *company_numbers
    )
    companies = extract["companies"].select(*CONTACT_COLUMNS, *company_numbers)
    contacts = join_any_key(companies, CONTACT_COLUMNS, people, "person_id")
    return distinct_normalized(employees.union(contacts.select(*employees.columns)))


def customers_sharing_contact_phone(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the names of customers whose phone number matches their primary contact's."""
    extract = Extract(spark, source_dir)
    contacts = extract["people"].select(
        F.col("person_id").alias("primary_contact_person_id"),
        normalize_text("phone_number").alias("phone"),
    )
    customers = (
        extract["companies"]
        .filter(~F.col("is_supplier"))
        .withColumn("phone", normalize_text("phone_number"))
    )
    return customers.join(
        contacts, ["primary_contact_person_id", "phone"], "left_semi"
    ).select("company_name")


def company_contact_roles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return one row per company and contact, with the role ``primary``, ``alternate`` or ``both``."""
    extract = Extract(spark, source_dir)
    people = extract["people"].select("person_id", "full_name")
    is_primary, is_alternate = (
        F.col(column) == F.col("person_id") for column in CONTACT_COLUMNS
    )
    role = (
        F.when(is_primary & is_alternate, "both")
        .when(is_primary, "primary")
        .otherwise("alternate")
    )
    return join_any_key(
        extract["companies"], CONTACT_COLUMNS, people, "person_id"
    ).select(
        "company_id",
        "person_id",
        role.alias("contact_role"),
        "is_supplier",
        "full_name",
    )


def _build_shared_contact_edges(companies: DataFrame) -> DataFrame:
    """Build edges from each company to the lowest ``company_id`` associated with each of its contacts.

    This produces at most two edges per company and avoids generating all pairs.
    """
    contacts = companies.select(
        "company_id", F.explode(F.array(*CONTACT_COLUMNS)).alias("person_id")
    )
    min_company_ids = contacts.groupBy("person_id").agg(
        F.min("company_id").alias("first_company_id")
    )
    return skew_join(contacts, min_company_ids, "person_id").select(
        "company_id", "first_company_id"
    )


def company_contact_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster companies connected by shared contacts, directly or transitively.

    The cluster ID is its lowest ``company_id``. Branches of the same chain fall into one cluster, and clusters
    containing both customers and suppliers warrant review by purchasing.
    """
    companies = Extract(spark, source_dir)["companies"]
    components = connected_components(_build_shared_contact_edges(companies)).toDF(
        "company_id", "component"
    )
    members = companies.join(components, "company_id", "left").select(
        "company_id",
        F.coalesce("component", "company_id").alias("cluster_id"),
        "is_supplier",
    )
    cluster_sizes = members.groupBy("cluster_id").agg(
        F.count("*").alias("cluster_size"),
        F.count_if("is_supplier").alias("supplier_count"),
    )
    return skew_join(members.drop("is_supplier"), cluster_sizes, "cluster_id")
