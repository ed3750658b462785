"""Declarative data-quality rules, the gate report and its verdict.

A rule counts offending rows of one table; it passes when the count is zero.
All row-level rules of a table share one scan and one aggregation.  A
uniqueness rule adds a grouping by its key, which the same aggregation reuses:
the table is grouped once by the key (with map-side partial counts), and the
row-level counts are summed from the per-key partials.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import schemas
from ..session import saved_table


@dataclass(frozen=True)
class Rule:
    """One quality rule.

    ``predicate`` builds the offending-row condition; a NULL result is not
    counted.  ``unique_keys`` makes it a uniqueness rule instead, which counts
    key values (NULL one value) found in more than one row.
    """

    tabla: str
    columna: str
    regla: str
    message: str
    predicate: Callable[[], Column] | None = None
    unique_keys: tuple[str, ...] = ()

    @property
    def layer(self) -> str:
        return self.tabla.split("_", 1)[0]


def rule_not_null(tabla: str, column: str, message: str, label: str | None = None) -> Rule:
    return Rule(tabla, label or column, "no_null", message, lambda: F.col(column).isNull())


def rule_min_length(tabla: str, column: str, message: str, n: int = 7) -> Rule:
    return Rule(tabla, column, "longitud_minima", message, lambda: F.length(column) < n)


def rule_unique(tabla: str, column: str, message: str) -> Rule:
    return Rule(tabla, column, "duplicados", message, unique_keys=(column,))


def rule_not_null_when(tabla: str, label: str, regla: str, message: str,
                       column: str, condition: Callable[[], Column]) -> Rule:
    return Rule(tabla, label, regla, message, lambda: condition() & F.col(column).isNull())


def rule_date_order(tabla: str, regla: str, message: str, earlier: str, later: str,
                    condition: Callable[[], Column]) -> Rule:
    return Rule(tabla, later, regla, message, lambda: condition() & (F.col(later) < F.col(earlier)))


def rule_positive(tabla: str, column: str, regla: str, message: str) -> Rule:
    return Rule(tabla, column, regla, message, lambda: F.col(column) <= 0)


def _delivered() -> Column:
    return F.col("estado") == "Entregado"


# The six bronze rules and three silver rules, in evaluation order.
BRONZE_RULES: tuple[Rule, ...] = (
    rule_not_null("bronze_compras", "factura", "Registros Nulos"),
    rule_min_length("bronze_compras", "factura", "IDs_cortos"),
    rule_unique("bronze_compras", "factura", "Registros Duplicados"),
    rule_not_null("bronze_compras", "fecha_orden", "fechas_Nulos", label="fecha_creacion"),
    rule_not_null("bronze_detalles", "factura", "Facturas nulos"),
    rule_not_null("bronze_detalles", "producto", "Productos nulos"),
)

SILVER_RULES: tuple[Rule, ...] = (
    rule_not_null_when("silver_compras", "estado", "no_null_si_entregado", "Registros Nulos",
                       "fecha_envio", _delivered),
    rule_date_order("silver_compras", "fecha_envio>=fecha_orden",
                    "Registros con fecha_envio < fecha_orden (estado='Entregado')",
                    "fecha_orden", "fecha_envio", _delivered),
    rule_positive("silver_detalles", "subtotal", "subtotal>_0", "Registros Nulos <= 0"),
)


def _table_counts(df: DataFrame, rules: Sequence[tuple[int, Rule]]) -> DataFrame:
    """Rows ``(ordinal, n)`` for the rules of one table, from one aggregation."""
    row_rules = [(i, r) for i, r in rules if not r.unique_keys]
    unique_rules = [(i, r) for i, r in rules if r.unique_keys]
    parts: list[DataFrame] = []
    if unique_rules:
        first_i, first = unique_rules[0]
        per_key = df.groupBy(*first.unique_keys).agg(
            F.count(F.lit(1)).alias("_rows"),
            *[F.count_if(r.predicate()).alias(f"_r{i}") for i, r in row_rules],
        )
        sums = [F.coalesce(F.sum(f"_r{i}"), F.lit(0)).cast("long").alias(f"c{i}") for i, _ in row_rules]
        agg = per_key.agg(F.count_if(F.col("_rows") > 1).cast("long").alias(f"c{first_i}"), *sums)
        parts.append(_explode_counts(agg, [first_i] + [i for i, _ in row_rules]))
        for i, r in unique_rules[1:]:
            extra = df.groupBy(*r.unique_keys).count().agg(
                F.count_if(F.col("count") > 1).cast("long").alias(f"c{i}")
            )
            parts.append(_explode_counts(extra, [i]))
    elif row_rules:
        agg = df.agg(*[F.count_if(r.predicate()).cast("long").alias(f"c{i}") for i, r in row_rules])
        parts.append(_explode_counts(agg, [i for i, _ in row_rules]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _explode_counts(agg: DataFrame, ordinals: Sequence[int]) -> DataFrame:
    structs = [F.struct(F.lit(i).alias("ordinal"), F.col(f"c{i}").alias("n")) for i in ordinals]
    return agg.select(F.inline(F.array(*structs)))


def rule_counts(tables: Mapping[str, DataFrame], rules: Sequence[Rule]) -> DataFrame:
    """``(ordinal, tabla, columna, regla, message, n)`` for every rule, 1-based
    ordinals in rule order."""
    numbered = list(enumerate(rules, start=1))
    counts = None
    for tabla in dict.fromkeys(r.tabla for r in rules):
        part = _table_counts(tables[tabla], [(i, r) for i, r in numbered if r.tabla == tabla])
        counts = part if counts is None else counts.unionByName(part)
    labels = [
        F.struct(
            F.lit(i).alias("ordinal"), F.lit(r.tabla).alias("tabla"), F.lit(r.columna).alias("columna"),
            F.lit(r.regla).alias("regla"), F.lit(r.message).alias("message"),
        )
        for i, r in numbered
    ]
    label_df = counts.sparkSession.range(1).select(F.inline(F.array(*labels)))
    return label_df.join(F.broadcast(counts), "ordinal", "left")


SET_ASIDE = schemas.struct_of("tabla STRING, columna STRING, regla STRING, fila STRING")


def set_aside(df: DataFrame, rules: Sequence[Rule], newest: str | None = None) -> tuple[DataFrame, DataFrame]:
    """The rows of a table that keep ``rules``, and all others with the rule they broke.

    A row that breaks several rules is set aside once, under the first.  Of
    rows that share the key of a uniqueness rule the one with the greatest
    ``newest`` stays (of equals, the last in the order of the columns, NULL
    first).  ``fila`` holds the row as JSON.
    """
    def label(rule: Rule) -> Column:
        return F.struct(*[F.lit(v).alias(n) for n, v in (("tabla", rule.tabla), ("columna", rule.columna), ("regla", rule.regla))])

    first_broken = F.coalesce(*[F.when(r.predicate(), label(r)) for r in rules if r.predicate is not None])
    # The rule is found once per row; filters on it stay above.
    marked = df.select(*df.columns, F.inline(F.array(F.struct(first_broken.alias("_rule")))))
    uniqueness = [r for r in rules if r.unique_keys]
    for rule in uniqueness:
        # Rows set aside already compete with none: each is a group of its own, so that they don't gather in one task.
        alone = F.when(F.col("_rule").isNotNull(), F.xxhash64(*df.columns))
        others = [c for c in df.columns if c not in rule.unique_keys and c != newest]
        place = F.row_number().over(Window.partitionBy(*rule.unique_keys, alone).orderBy(*map(F.desc, [newest, *others])))
        marked = marked.withColumn("_place", place).withColumn(
            "_rule", F.coalesce("_rule", F.when(F.col("_place") > 1, label(rule)))).drop("_place")
    if uniqueness:
        marked = saved_table(marked, "marked-rows")
    row = F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("fila")
    return marked.where("_rule is null").drop("_rule"), marked.where("_rule is not null").select("_rule.*", row)


def quality_report(tables: Mapping[str, DataFrame], rules: Sequence[Rule],
                   now: _dt.datetime = schemas.DEFAULT_NOW) -> DataFrame:
    """One row per rule: ordinal, tabla, columna, regla, cumple, detalle,
    fecha_validacion.  ``detalle`` is the message, ``': '`` and the count."""
    counts = rule_counts(tables, rules)
    return counts.select(
        "ordinal", "tabla", "columna", "regla",
        (F.col("n") == 0).alias("cumple"),
        F.concat(F.col("message"), F.lit(": "), F.col("n").cast("string")).alias("detalle"),
        F.lit(now).cast("timestamp").alias("fecha_validacion"),
    )


def with_verdict(report: DataFrame) -> DataFrame:
    """Adds ``veredicto`` to every row: success only when every rule passed.

    The report has one row per rule, a size fixed by the rule list, so one
    window over all of it sees every rule without recomputing the counts.
    """
    all_pass = F.min(F.col("cumple").cast("int")).over(Window.partitionBy())
    return report.withColumn(
        "veredicto",
        F.when(all_pass == 1, F.lit(schemas.VERDICT_PASS)).otherwise(F.lit(schemas.VERDICT_FAIL)),
    )


def next_log_ids(report: DataFrame, log: DataFrame) -> DataFrame:
    """Gives report rows the ids that continue the log: max id plus ordinal."""
    return report.withColumn("id", max_id(log) + F.col("ordinal").cast("long"))


def max_id(log: DataFrame) -> Column:
    """Scalar subquery: the largest id of a log, 0 when it is empty."""
    return log.agg(F.coalesce(F.max("id"), F.lit(0)).cast("long")).scalar()


def gate(tables: Mapping[str, DataFrame], rules: Sequence[Rule], log: DataFrame,
         now: _dt.datetime = schemas.DEFAULT_NOW) -> DataFrame:
    """The gate rows: id, the report columns and veredicto, ordered by id."""
    report = with_verdict(next_log_ids(quality_report(tables, rules, now), log))
    return report.select(*schemas.column_names(schemas.GATE_ROWS)).orderBy("id")


def passed(gate_rows: DataFrame) -> bool:
    """The verdict of a gate, the one value brought back to the driver."""
    row = gate_rows.agg(F.count_if(~F.col("cumple")).alias("failed")).first()
    return row is not None and row["failed"] == 0


def assign_identity(batch: DataFrame, order_by: Sequence[str], base: int | Column) -> DataFrame:
    """Adds ``id``: dense, increasing in ``order_by`` order, starting after ``base``.

    ``base`` is a number or a scalar ``Column`` (see :func:`max_id`).  A batch
    is a rule report, whose size the rules bound, so one task numbers it.
    """
    base_col = base if isinstance(base, Column) else F.lit(int(base)).cast("long")
    numbered = F.row_number().over(Window.orderBy(*[F.col(c) for c in order_by]))
    return batch.withColumn("id", (base_col + numbered).cast("long"))
