"""References between tables that lead nowhere, whose rows silently drop out of the joined reports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.plans import service, sheets, testing
from martkit.sources.tables import input_table

# Referring columns of every table, and the key each must match.
REFERENCES = {
    "project": {
        "opportunity_id": "opportunity", "region_id": "region", "practice_id": "practice",
        "parent_project_id": "project", "opportunity_account_name": "account name",
    },
    "project_order": {"Project_ID": "project"},
    "problem": {"company_id": "account"},
    "incident_extract": {"company": "account name"},
    "account_mapping": {"psa_project_id": "project", "snow_account_id": "account", "test_project_id": "test project"},
}


def loosely(value: Column) -> Column:
    """Lower case, without white space of any kind at either end."""
    return F.regexp_replace(F.lower(value), r"(?U)\A\s+|\s+\z", "")


def referring_values(table: DataFrame, name: str) -> DataFrame:
    """Rows per distinct value of every referring column of one table, from a single scan."""
    entries = [
        F.struct(F.lit(f"{name}.{column}").alias("reference"), F.lit(key).alias("key"), F.col(column).cast("string").alias("value"))
        for column, key in REFERENCES[name].items()
    ]
    values = table.select(F.inline(F.array(*entries))).where("value is not null")
    return values.groupBy("reference", "key", "value").agg(F.count(F.lit(1)).alias("source_rows"))


def unmatched(values: DataFrame, keys: DataFrame) -> DataFrame:
    """Referring values that equal no key exactly, with the least key that equals them loosely.

    ``values`` comes from :func:`referring_values`; ``keys`` has columns key and value.
    """
    near = keys.where("value is not null").groupBy("key", loosely(F.col("value")).alias("loose")).agg(F.min("value").alias("near_match"))
    missing = values.join(keys, ["key", "value"], "left_anti").withColumn("loose", loosely(F.col("value")))
    return missing.join(near, ["key", "loose"], "left").select("reference", "value", "source_rows", "near_match")


def unmatched_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids and names in the source tables and mapping sheets that match nothing."""
    tables = {name: input_table(spark, data_dir, name) for name in ("project", "project_order", "incident_extract", "customer_account")}
    tables["problem"] = service.read_problems(spark, data_dir)
    tables["account_mapping"] = sheets.mapping_rows(sheets.rows_table(spark, data_dir))
    keys = {
        "opportunity": input_table(spark, data_dir, "opportunity").select("OpportunityID"),
        "region": input_table(spark, data_dir, "region_hierarchy").select("region_id"),
        "practice": input_table(spark, data_dir, "practice").select("practice_id"),
        "project": tables["project"].select("project_id"),
        "account": tables["customer_account"].select("system_id"),
        "account name": tables["customer_account"].select("account_name"),
        "test project": testing.project_probe_status(spark, data_dir).where("status = 'found'").select("project_id"),
    }
    return unmatched(
        reduce(DataFrame.union, (referring_values(tables[name], name) for name in REFERENCES)),
        reduce(DataFrame.union, (ids.select(F.lit(key).alias("key"), F.col(ids.columns[0]).cast("string").alias("value")) for key, ids in keys.items())),
    )
