"""Entity resolution for codes that identify the same security."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from fundtally.operators.graph import connected_components
from fundtally.operators.joins import lookup_join
from fundtally.sources.scratch import materialize


def group_security_codes(positions: DataFrame, bond_reference: DataFrame) -> DataFrame:
    """Build a cross-reference of all symbols, ISINs and SEDOLs.

    Codes in the same row form an edge, and each connected component is a group. Each `code` is
    returned with its group's minimum code and size.
    """
    code_pairs = positions.selectExpr(
        "symbol AS a", "security_identifier AS b"
    ).unionByName(bond_reference.selectExpr("isin AS a", "sedol AS b"))
    edges = materialize(
        code_pairs.selectExpr("nullif(a, '') AS a", "nullif(b, '') AS b").distinct(),
        "code-links",
    )
    components = connected_components(edges).toDF("code", "root")
    sizes = components.groupBy(col("root").alias("group_code")).agg(
        count("*").alias("others")
    )
    codes = (
        edges.selectExpr("explode(array(a, b)) AS code")
        .filter("code IS NOT NULL")
        .distinct()
        .join(components, "code", "left")
        .selectExpr("code", "coalesce(root, code) AS group_code")
    )
    return lookup_join(codes, sizes, ["group_code"], "left").selectExpr(
        "code", "group_code", "coalesce(others, 0) + 1 AS group_size"
    )
