"""String expressions over catalog metadata: groups, ports, join clauses, cards and hashed tokens."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholder of a table without summary or description ("no business description").
NO_DESCRIPTION = "无业务描述"


def group_label(group: Column) -> Column:
    """Text before the last '-' of a group ("<label>-<id>"); the whole group when it has no '-'."""
    return F.when(F.instr(group, "-") > 0, F.regexp_extract(group, r"^(.*)-", 1)).otherwise(group)


def group_id(group: Column) -> Column:
    """Text after the last '-' of a group; NULL when the group has no '-'."""
    return F.when(F.instr(group, "-") > 0, F.substring_index(group, "-", -1))


def scope_group_id(group: Column) -> Column:
    """Group id for model scoping: text after the last '-', 'default' when empty or NULL."""
    gid = F.substring_index(group, "-", -1)
    return F.when(group.isNull() | (F.trim(gid) == ""), F.lit("default")).otherwise(gid)


def on_side_column(side: Column) -> Column:
    """Column part of one side of 'a.x = b.y': the text after its last '.', NULL without a '.'."""
    return F.when(F.instr(side, ".") > 0, F.substring_index(side, ".", -1))


def split_on_clause(on: Column) -> tuple[Column, Column]:
    """Left and right column of an equality clause, split at its first '='."""
    has_eq = F.instr(on, "=") > 0
    left = F.trim(F.substring_index(on, "=", 1))
    right = F.trim(F.regexp_extract(on, r"^[^=]*=([\s\S]*)$", 1))
    return F.when(has_eq, on_side_column(left)), F.when(has_eq, on_side_column(right))


def port_parts(port: Column) -> Column:
    """A 'db-table-field' port split on '-', or NULL when malformed.

    The table may itself contain '-': it is every part between the first
    and the last.  Fewer than three parts, or any empty part, is malformed.
    """
    parts = F.split(port, "-")
    ok = port.isNotNull() & (F.size(parts) >= 3) & ~F.exists(parts, lambda p: p == "")
    n = F.size(parts)
    table = F.array_join(F.slice(parts, F.lit(2), F.greatest(n - 2, F.lit(1))), "-")
    return F.when(ok, F.struct(parts[0].alias("db"), table.alias("table"), F.element_at(parts, -1).alias("field")))


def reverse_cardinality(card: Column) -> Column:
    return F.array_join(F.reverse(F.split(card, ":")), ":")


def remove_blanks(text: Column) -> Column:
    return F.regexp_replace(text, r"\s+", "")


def card_text(name, summary, description, layer, columns, base_table, joins) -> Column:
    """One search text per table: name, summary, layer, column grid and lineage, joined by '. '."""
    header = F.array(F.lit("| Field | Type | Comment |"), F.lit("|---|---|---|"))
    rows = F.transform(
        columns,
        lambda c: F.concat(
            F.lit("| "), F.coalesce(c["name"], F.lit("")), F.lit(" | "), F.coalesce(c["type"], F.lit("String")),
            F.lit(" | "), F.coalesce(c["comment"], F.lit("")), F.lit(" |"),
        ),
    )
    grid = F.concat(F.lit("Fields Detail:\n"), F.array_join(F.concat(header, rows), "\n"))
    related = F.when(
        joins.isNotNull(), F.concat(F.lit("Related Tables: "), F.array_join(F.transform(joins, lambda j: j["table"]), ", "))
    )
    return F.concat_ws(
        ". ",
        F.concat(F.lit("Table Name: "), name),
        F.concat(F.lit("Table Business Comment: "), F.coalesce(summary, description, F.lit(NO_DESCRIPTION))),
        F.concat(F.lit("Data Layer: "), layer),
        grid,
        F.when(base_table.isNotNull(), F.concat(F.lit("Source Table: "), base_table)),
        related,
    )


def token_buckets(text: Column, dim: int) -> Column:
    """Hash bucket of every token of a text.

    Tokens are maximal runs of Unicode letters and digits of the lower-cased
    text; a token's bucket is the first 8 hex digits of its UTF-8 MD5, read
    as an unsigned number, modulo ``dim``.
    """
    tokens = F.regexp_extract_all(F.lower(text), F.lit(r"([\p{L}\p{N}]+)"), 1)
    return F.transform(
        tokens, lambda t: F.pmod(F.conv(F.substring(F.md5(t), 1, 8), 16, 10).cast("bigint"), F.lit(dim)).cast("int")
    )


def dense_from_counts(counts, sum_sq, dim: int) -> Column:
    """Dense float vector from a bucket -> count map, divided by its Euclidean length."""
    norm = F.sqrt(sum_sq.cast("double"))
    return F.transform(
        F.sequence(F.lit(0), F.lit(dim - 1)),
        lambda i: F.when(norm > 0, F.coalesce(F.element_at(counts, i), F.lit(0)) / norm).otherwise(F.lit(0.0)).cast("float"),
    )
