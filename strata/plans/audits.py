"""Modelling-rule audits over the catalog, one row per violation.

The warehouse's layering, isolation, naming, commenting and reference rules
are checked as queries over the flattened catalog rather than trusted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.catalog_text import group_id
from strata.operators.graph import connected_components, layers_of, reachability
from strata.plans.catalog import _win, columns_list, lineage_list, relations_list
from strata.plans.living_catalog import schema_drift
from strata.sources.tables import read_table

# Column types allowed in derived (non-raw) tables.
STANDARD_TYPES = ("Date", "String", "Int32", "Int64", "DateTime", "Decimal(30,10)")
SNAKE_CASE = r"^[a-z_][a-z0-9_]*$"


def layer_flow(win: DataFrame) -> DataFrame:
    """Lineage edges that break the layer rules or point at unknown tables."""
    edges = lineage_list(win)
    layers = win.select(F.col("table_name").alias("t"), F.upper(F.trim("layer")).alias("l"))
    e = edges.alias("e").join(layers.alias("me"), F.col("e.table_name") == F.col("me.t"), "left").join(
        layers.alias("up"), F.col("e.upstream") == F.col("up.t"), "left"
    ).select(
        F.col("e.table_name").alias("table_name"), F.col("me.l").alias("layer"), F.col("e.upstream").alias("upstream"),
        F.col("up.l").alias("upstream_layer"), F.col("up.t").isNotNull().alias("known"),
    )
    rule = (
        F.when(~F.col("known"), F.lit("unknown_upstream"))
        .when((F.col("layer") == "DWD") & (F.col("upstream_layer") != "ODS"), F.lit("dwd_reads_non_ods"))
        .when(F.col("layer").isin("DWS", "ADS") & ~F.col("upstream_layer").isin("DWD", "DIM"), F.lit("service_reads_non_dwd"))
    )
    return e.select("table_name", "layer", "upstream", "upstream_layer", rule.alias("rule")).where(
        F.col("rule").isNotNull()
    ).dropDuplicates(["table_name", "upstream", "rule"])


def group_isolation(win: DataFrame) -> DataFrame:
    """Detail tables mixing business groups, and groups with more than one detail table."""
    tabs = win.select("table_name", F.upper(F.trim("layer")).alias("layer"), group_id(F.col("group")).alias("gid"))
    edges = lineage_list(win)
    ups = edges.join(tabs.select(F.col("table_name").alias("upstream"), F.col("gid").alias("ugid")), "upstream")
    dwd = tabs.where(F.col("layer") == "DWD")
    mixed = ups.join(dwd.select("table_name"), "table_name", "left_semi").where(F.col("ugid").isNotNull()).groupBy(
        "table_name"
    ).agg(F.array_sort(F.collect_set("ugid")).alias("ids")).where(F.size("ids") > 1).select(
        F.col("table_name").alias("subject"), F.lit("dwd_mixes_groups").alias("rule"),
        F.array_join("ids", ",").alias("detail"),
    )
    many = dwd.where(F.col("gid").isNotNull()).groupBy("gid").agg(
        F.array_sort(F.collect_list("table_name")).alias("names")
    ).where(F.size("names") > 1).select(
        F.col("gid").alias("subject"), F.lit("group_has_many_dwd").alias("rule"), F.array_join("names", ",").alias("detail")
    )
    return mixed.unionByName(many)


def naming_contract(win: DataFrame) -> DataFrame:
    """Table names, column names, column order and types that break the naming and schema rules."""
    t = win.select("table_name", "layer", "columns")
    name = F.col("table_name")
    suffixed = name.endswith("_df") | name.endswith("_di")
    table_rules = F.array_compact(F.array(
        F.when(~name.startswith(F.concat(F.lower("layer"), F.lit("_"))), F.lit("bad_prefix")),
        F.when(F.col("layer").isin("DWD", "DIM", "DWS", "ADS") & ~suffixed, F.lit("missing_load_suffix")),
        F.when((F.col("layer") == "ODS") & suffixed, F.lit("ods_has_load_suffix")),
        F.when((F.col("layer") != "ODS") & ~F.coalesce(F.get("columns", 0)["name"] == "_pt", F.lit(False)), F.lit("pt_not_first")),
        F.when((F.col("layer") != "ODS") & ~F.coalesce(F.get("columns", 1)["name"] == "pur_id", F.lit(False)),
               F.lit("pur_id_not_second")),
    ))
    table_level = t.select("table_name", F.lit(0).alias("ordinal"), F.explode(table_rules).alias("rule"))
    cols = t.select("table_name", "layer", F.posexplode("columns").alias("pos", "c"))
    col_rules = F.array_compact(F.array(
        F.when(~F.coalesce(F.col("c.name").rlike(SNAKE_CASE), F.lit(False)), F.lit("non_snake_column")),
        F.when((F.col("layer") != "ODS") & ~F.coalesce(F.col("c.type").isin(*STANDARD_TYPES), F.lit(False)),
               F.lit("bad_type")),
    ))
    column_level = cols.select(
        "table_name", (F.col("pos") + 1).cast("int").alias("ordinal"), F.explode(col_rules).alias("rule")
    )
    return table_level.unionByName(column_level)


def comment_coverage(win: DataFrame) -> DataFrame:
    """Tables whose columns are not all commented, with the commented share."""
    commented = F.size(F.filter("columns", lambda c: c["comment"].isNotNull() & (F.trim(c["comment"]) != "")))
    out = win.select(
        "table_name", F.size("columns").cast("int").alias("columns"), commented.cast("int").alias("commented")
    )
    return out.where((F.col("columns") > 0) & (F.col("commented") < F.col("columns"))).select(
        "table_name", "columns", "commented", (F.col("commented") / F.col("columns")).cast("double").alias("coverage")
    )


def column_references(win: DataFrame) -> DataFrame:
    """Relation endpoints naming tables or columns the catalog does not have."""
    rel = relations_list(win)
    names = win.select(F.col("table_name").alias("known_table"))
    cols = columns_list(win).select(F.col("table_name").alias("ct"), F.col("name").alias("cn")).distinct()
    r = rel.join(names, rel["target"] == names["known_table"], "left")
    r = r.join(cols.alias("own"), (F.col("table_name") == F.col("own.ct")) & (F.col("column_name") == F.col("own.cn")), "left")
    r = r.select(
        "table_name", "position", "target", "column_name", "target_column", "known_table",
        F.col("own.cn").isNotNull().alias("own_ok"),
    )
    r = r.join(cols.alias("tc"), (F.col("target") == F.col("tc.ct")) & (F.col("target_column") == F.col("tc.cn")), "left")
    r = r.select("*", F.col("tc.cn").isNotNull().alias("target_ok"))
    unknown_target = r.where(F.col("known_table").isNull()).select(
        "table_name", "position", F.lit("unknown_target_table").alias("rule"), F.col("target").alias("reference"))
    unknown_col = r.where(F.col("column_name").isNull() | ~F.col("own_ok")).select(
        "table_name", "position", F.lit("unknown_column").alias("rule"), F.col("column_name").alias("reference"))
    unknown_tcol = r.where(F.col("known_table").isNotNull() & (F.col("target_column").isNull() | ~F.col("target_ok"))).select(
        "table_name", "position", F.lit("unknown_target_column").alias("rule"), F.col("target_column").alias("reference"))
    return unknown_target.unionByName(unknown_col).unionByName(unknown_tcol)


def lineage_closure(win: DataFrame, max_hops: int | None = None) -> DataFrame:
    """All upstream tables of every derived table, with the shortest hop count."""
    edges = lineage_list(win).select(F.col("table_name").alias("src"), F.col("upstream").alias("dst"))
    r = reachability(edges, max_hops=max_hops, keep_self=True)
    return r.select(F.col("src").alias("table_name"), F.col("dst").alias("upstream"), "hops")


def named_columns(win: DataFrame) -> DataFrame:
    """``table_name, column_name`` of all columns with a name, each once."""
    return columns_list(win).where("name is not null").select("table_name", F.col("name").alias("column_name")).distinct()


def report_field_trace(win: DataFrame) -> DataFrame:
    """For every report and every field that its upstreams offer: the nearest tables that have it, and whether the report has it too."""
    layers = win.select("table_name", "layer")
    reports = layers.where(F.col("layer").isin("DWS", "ADS")).select("table_name")
    columns = named_columns(win)
    upstreams = lineage_closure(win).join(reports, "table_name", "left_semi").where("table_name <> upstream")
    offered = upstreams.join(columns.withColumnRenamed("table_name", "upstream"), "upstream")
    nearest = offered.groupBy("table_name", "column_name").agg(F.min("hops").alias("hops"))
    return (
        offered.join(nearest, ["table_name", "column_name", "hops"])
        .join(layers.select(F.col("table_name").alias("upstream"), F.col("layer").alias("upstream_layer")), "upstream")
        .join(columns.withColumn("own", F.lit(True)), ["table_name", "column_name"], "left")
        .select("table_name", "column_name", "upstream", "upstream_layer", "hops", F.col("own").isNotNull().alias("in_report"))
    )


def change_impact(win: DataFrame, drift: DataFrame) -> DataFrame:
    """Tables that lost or retyped source columns can break, their columns at risk, and the wave in which to repair them."""
    columns = named_columns(win)
    removed = drift.where("change = 'table_removed'").select("table_name")
    lost = drift.where(F.col("change").isin("column_removed", "type_changed")).select("table_name", "column_name")
    changed = removed.union(lost.select("table_name")).distinct().withColumnRenamed("table_name", "upstream")
    lost = lost.union(removed.join(columns, "table_name").select("table_name", "column_name")).distinct()
    layers = win.select("table_name", "layer")
    hit = lineage_closure(win).join(changed, "upstream", "left_semi").join(layers, "table_name", "left_semi").select("table_name", "upstream")
    risky = hit.join(lost.withColumnRenamed("table_name", "upstream"), "upstream").select("table_name", "column_name")
    risky = risky.join(columns, ["table_name", "column_name"], "left_semi").groupBy("table_name").agg(
        F.array_sort(F.collect_set("column_name")).alias("columns_at_risk"))
    counts = hit.groupBy("table_name").agg(F.count_distinct("upstream").alias("changed_upstreams"))
    direct = lineage_list(win).select(F.col("table_name").alias("src"), F.col("upstream").alias("dst"))
    waves = layers_of(counts.select(F.col("table_name").alias("node")), direct)
    return layers.join(counts, "table_name").join(risky, "table_name", "left").join(waves.withColumnRenamed("node", "table_name"), "table_name", "left").select(
        "table_name", "layer", "changed_upstreams", F.coalesce("columns_at_risk", F.array().cast("array<string>")).alias("columns_at_risk"),
        F.col("layer_number").alias("wave"),
    )


def wide_table_reach(win: DataFrame) -> DataFrame:
    """Tables reachable from each catalog table along many-to-one and one-to-one relations."""
    rel = relations_list(win)
    card = F.regexp_replace(F.col("cardinality"), r"\s+", "")
    edges = rel.where(card.isin("n:1", "1:1")).select(F.col("table_name").alias("src"), F.col("target").alias("dst"))
    r = reachability(edges, keep_self=False)
    return r.select(F.col("src").alias("root"), F.col("dst").alias("table_name"), "hops")


def relation_components(win: DataFrame) -> DataFrame:
    """Connected components of the relation graph among catalog tables."""
    names = win.select(F.col("table_name").alias("node"))
    rel = relations_list(win)
    edges = rel.join(names.withColumnRenamed("node", "target"), "target", "left_semi").select(
        F.col("table_name").alias("src"), F.col("target").alias("dst")
    )
    comp = connected_components(names, edges)
    return comp.select(F.col("node").alias("table_name"), "component", F.col("size").cast("bigint").alias("size"))


def run_layer_flow_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return layer_flow(_win(spark, source_dir))


def run_group_isolation_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return group_isolation(_win(spark, source_dir))


def run_naming_contract_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return naming_contract(_win(spark, source_dir))


def run_comment_coverage_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return comment_coverage(_win(spark, source_dir))


def run_column_reference_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return column_references(_win(spark, source_dir))


def run_lineage_closure(spark: SparkSession, source_dir: str, max_hops: int | None = None) -> DataFrame:
    return lineage_closure(_win(spark, source_dir), max_hops)


def run_wide_table_reach(spark: SparkSession, source_dir: str) -> DataFrame:
    return wide_table_reach(_win(spark, source_dir))


def run_catalog_relation_components(spark: SparkSession, source_dir: str) -> DataFrame:
    return relation_components(_win(spark, source_dir))




def run_report_field_trace(spark: SparkSession, source_dir: str) -> DataFrame:
    return report_field_trace(_win(spark, source_dir))


def run_source_change_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    """What the differences between the catalog and the live column listings can break."""
    win = _win(spark, source_dir)
    return change_impact(win, schema_drift(win, read_table(spark, source_dir, "schema_column")))
