"""Declared integrity rules as DataFrame checks: NOT NULL, enums, keys, references.

Each check is one scan per table (violations are exploded from an array of
candidate problems) or one aggregate or anti-join per key, so a report costs
a pass over the data, never a per-row lookup.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from encore.sources.schemas import FOREIGN_KEYS, LINK_KEYS, TABLES, ForeignKey, TableSpec

KEY_SEPARATOR = "|"


def row_key(spec: TableSpec) -> F.Column:
    """The primary key as text, parts joined by ``|``."""
    parts = [F.col(c).cast("string") for c in spec.primary_key]
    return F.concat_ws(
        KEY_SEPARATOR,
        *[F.coalesce(part, F.lit("")) if c in spec.blank_parts else part for c, part in zip(spec.primary_key, parts)],
    )


def row_problems(df: DataFrame, spec: TableSpec) -> F.Column:
    """Array of ``(column_name, problem)`` structs for one row."""
    checks = [
        F.when(F.col(c).isNull(), F.struct(F.lit(c).alias("column_name"), F.lit("null").alias("problem")))
        for c in spec.required
    ]
    for c, allowed in spec.enums.items():
        checks.append(
            F.when(
                F.col(c).isNotNull() & ~F.col(c).isin(*allowed),
                F.struct(F.lit(c).alias("column_name"), F.lit("enum").alias("problem")),
            )
        )
    return F.array_compact(F.array(*checks))


def constraint_violations(df: DataFrame, spec: TableSpec) -> DataFrame:
    """``table_name, row_key, column_name, problem`` for every NOT NULL or enum violation."""
    exploded = df.select(row_key(spec).alias("row_key"), F.explode(row_problems(df, spec)).alias("p"))
    return exploded.select(
        F.lit(spec.name).alias("table_name"), "row_key", "p.column_name", "p.problem"
    ).distinct()


def duplicate_keys(df: DataFrame, spec: TableSpec) -> DataFrame:
    """``table_name, key_name, key_value, occurrences`` for key values held by several rows."""
    out = None
    for key in spec.unique_keys:
        # A key value with any null part never collides.
        complete = df
        for c in key:
            complete = complete.where(F.col(c).isNotNull())
        dup = (
            complete.groupBy(*key)
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1)
            .select(
                F.lit(spec.name).alias("table_name"),
                F.lit(",".join(key)).alias("key_name"),
                F.concat_ws(KEY_SEPARATOR, *[F.col(c) for c in key]).alias("key_value"),
                "occurrences",
            )
        )
        out = dup if out is None else out.unionByName(dup)
    return out


def orphans(child: DataFrame, parent: DataFrame, fk: ForeignKey) -> DataFrame:
    """Rows of ``child`` whose non-null reference matches no parent row."""
    refs = child.where(F.col(fk.column).isNotNull())
    parents = parent.select(F.col(fk.parent_column).alias(fk.column))
    missing = refs.join(parents, fk.column, "left_anti")
    return missing.select(
        F.lit(fk.child).alias("table_name"),
        F.lit(fk.column).alias("column_name"),
        row_key(TABLES[fk.child]).alias("row_key"),
        F.col(fk.column).alias("missing_value"),
    ).distinct()


def links_to(links: DataFrame, parent: str, gone: DataFrame) -> DataFrame:
    """The ``catalog_links`` rows with an end among the removed ids ``gone`` (first column) of a parent table."""
    ids = gone.select(F.col(gone.columns[0]).alias("_gone")).distinct()
    out = None
    for column in ("owner_id", "other_id"):
        kinds = [key.kind for key in LINK_KEYS if key.parent == parent and key.column == column]
        if kinds:
            hit = links.where(F.col("kind").isin(kinds)).join(ids, F.col(column) == F.col("_gone"), "left_semi")
            out = hit if out is None else out.unionByName(hit)
    return out.distinct()


def rejected_rows(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Rows with a constraint problem or a primary key held by several rows, with ``reason``."""
    copies = F.count(F.lit(1)).over(Window.partitionBy(*spec.primary_key))
    problems = row_problems(df, spec)
    reason = F.when(F.size(problems) > 0, F.lit("constraint")).when(copies > 1, F.lit("duplicate_key"))
    return df.withColumn("reason", reason)


def foreign_keys_of(tables: set[str]) -> list[ForeignKey]:
    return [fk for fk in FOREIGN_KEYS if fk.child in tables and fk.parent in tables]
