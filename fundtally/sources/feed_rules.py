"""Feed rules, which map each fund's name to the date format used in its file names."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from fundtally.errors import InvalidSettingsError
from fundtally.schemas import TABLE_SCHEMAS, require_columns
from fundtally.sources.stores import Store

# Built-in funds and their date formats, used when no custom rules are provided.
DEFAULT_RULES = {
    "Applebead": "dd-MM-yyyy",
    "Belaware": "dd_MM_yyyy",
    "Catalysm": "yyyy-MM-dd",
    "Gohen": "MM-dd-yyyy",
    "Leeder": "MM_dd_yyyy",
    "Magnum": "dd-MM-yyyy",
    "Trustmind": "yyyyMMdd",
    "Virtous": "MM-dd-yyyy",
    "Wallington": "dd_MM_yyyy",
    "Whitestone": "dd-MM-yyyy",
}


def load_rules(spark: SparkSession, path: str | None = None) -> DataFrame:
    """Load rules from a Parquet table or a CSV file with a header, or return the defaults if `path` is None."""
    schema = TABLE_SCHEMAS["feed_rules"]
    if path is None:
        rules_map = create_map(
            *(lit(value) for rule in DEFAULT_RULES.items() for value in rule)
        )
        return spark.tvf.explode(rules_map).toDF(*schema.names)
    rules_df = (
        spark.read.csv(path, header=True, escape='"')
        if path.endswith(".csv")
        else spark.read.parquet(path)
    )
    require_columns(path, rules_df.schema, schema)
    duplicate = rules_df.groupBy("fund_name").count().filter("count > 1").first()
    if duplicate:
        raise InvalidSettingsError(
            f"{path} has {duplicate['count']} rules for {duplicate['fund_name']}"
        )
    return rules_df.select(*schema.names)


def resolve_rules(store: Store, path: str | None = None) -> DataFrame:
    """Return the rules at `path`, falling back to the stored rules and then to the defaults.

    Null date formats at `path` are filled from the store, which holds any formats adopted since.
    """
    if not store.has("feed_rules") or (stored_df := store.read("feed_rules")).isEmpty():
        return load_rules(store.spark, path)
    if path is None:
        return stored_df
    joined_df = load_rules(store.spark, path).join(
        stored_df.toDF("fund_name", "adopted"), "fund_name", "left"
    )
    return joined_df.selectExpr(
        "fund_name", "coalesce(date_format, adopted) AS date_format"
    )
