"""Reports over the quality log: gate verdicts, alert payloads and digests,
rule trends, interrupted runs and identity-preserving appends.

A gate run is the set of log rows with the same layer (the text of ``tabla``
before its first ``_``) and the same ``fecha_validacion``.  A retried append
can repeat a run's rows with new ids; such copies count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import schemas
from ..functions.columns import utc_date, utc_month
from ..operators.quality import assign_identity, max_id

RULE_ROW = ["tabla", "columna", "regla", "cumple", "detalle", "fecha_validacion"]
RUN_KEY = ["layer", "fecha_validacion"]


def distinct_rule_rows(log: DataFrame) -> DataFrame:
    """One row per distinct rule row with its layer, first id and copies."""
    return (
        log.withColumn("layer", F.substring_index("tabla", "_", 1))
        .groupBy("layer", *RULE_ROW)
        .agg(F.min("id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
    )


def gate_runs(log: DataFrame) -> DataFrame:
    """One row per gate run: rules, failed, veredicto and appended_twice."""
    runs = distinct_rule_rows(log).groupBy(*RUN_KEY).agg(
        F.count(F.lit(1)).cast("int").alias("rules"),
        F.count_if(~F.col("cumple")).cast("int").alias("failed"),
        (F.max("copies") > 1).alias("appended_twice"),
    )
    return runs.select(
        *RUN_KEY, "rules", "failed",
        F.when(F.col("failed") == 0, schemas.VERDICT_PASS).otherwise(schemas.VERDICT_FAIL).alias("veredicto"),
        "appended_twice",
    )


def gate_verdicts(log: DataFrame) -> DataFrame:
    """Whether every logged gate run passed, the verdict that admits the next layer."""
    return gate_runs(log)


def _failed_rules(log: DataFrame) -> DataFrame:
    """Per gate run with failures, its failed rules sorted by first id.

    A run holds one row per rule of a gate, so the list per run is bounded by
    the rule list, never by the data.
    """
    failed = distinct_rule_rows(log).where(~F.col("cumple"))
    item = F.struct(
        F.col("first_id").alias("k"),
        F.struct("tabla", "columna", "regla", "cumple", "detalle").alias("r"),
    )
    runs = failed.groupBy(*RUN_KEY).agg(F.array_sort(F.collect_list(item)).alias("items"))
    return runs.select(*RUN_KEY, F.transform("items", lambda x: x["r"]).alias("rules"))


def failure_payloads(log: DataFrame) -> DataFrame:
    """Per failed gate run, the JSON list of failed rules handed to alerting."""
    runs = _failed_rules(log)
    return runs.select(
        *RUN_KEY,
        F.size("rules").cast("int").alias("n_failed"),
        F.to_json("rules").alias("payload"),
    )


DIGEST_FIELDS = ("tabla", "columna", "regla", "cumple", "detalle")


def digest_text(rules_col: str = "rules") -> F.Column:
    """Plain-text message for an array of failed-rule structs.

    Each failure is numbered from 1, then one ``  - key: value`` line per field
    and an empty line.  ``cumple`` prints as ``False``.
    """
    def one(r, i):
        lines = [F.format_string("📌Problema de Calidad N° %d:\n", i + 1)]
        for field in DIGEST_FIELDS:
            value = (
                F.when(r[field], F.lit("True")).otherwise(F.lit("False")) if field == "cumple" else r[field]
            )
            lines.append(F.concat(F.lit(f"  - {field}: "), F.coalesce(value.cast("string"), F.lit("None")), F.lit("\n")))
        lines.append(F.lit("\n"))
        return F.concat(*lines)

    return F.array_join(F.transform(rules_col, one), "")


def failure_digest(log: DataFrame) -> DataFrame:
    """Per failed gate run, the message body sent to the data owners."""
    return _failed_rules(log).select(*RUN_KEY, digest_text("rules").alias("digest"))


def failure_digest_from_payload(payloads: DataFrame, payload_col: str = "payload") -> DataFrame:
    """Parses JSON payloads back into rule structs and renders their digest."""
    schema = "array<struct<tabla:string,columna:string,regla:string,cumple:boolean,detalle:string>>"
    return payloads.withColumn("_rules", F.from_json(payload_col, schema)).withColumn(
        "digest", digest_text("_rules")
    ).drop("_rules")


def failure_notice(gate_rows: DataFrame) -> DataFrame:
    """Per failed gate among ``gate_rows``: its failed rules as JSON and as text."""
    return failure_digest_from_payload(failure_payloads(gate_rows))


def rule_failure_trend(log: DataFrame) -> DataFrame:
    """Each rule's runs, failures, failing record counts and last failure per month."""
    rows = distinct_rule_rows(log).withColumn("mes", utc_month("fecha_validacion"))
    count_text = F.substring_index("detalle", ": ", -1)
    return rows.groupBy("mes", "tabla", "columna", "regla").agg(
        F.count(F.lit(1)).cast("int").alias("runs"),
        F.count_if(~F.col("cumple")).cast("int").alias("failures"),
        F.sum(F.trim(count_text).try_cast("bigint")).cast("bigint").alias("failed_records"),
        F.max(F.when(~F.col("cumple"), F.col("fecha_validacion"))).alias("last_failure"),
    )


def stopped_runs(log: DataFrame) -> DataFrame:
    """Load days whose log shows an interrupted or a repeated run."""
    runs = gate_runs(log).withColumn("dia", utc_date("fecha_validacion"))
    days = runs.groupBy("dia").agg(
        F.count_if(F.col("layer") == "bronze").cast("int").alias("bronze_runs"),
        F.count_if(F.col("layer") == "silver").cast("int").alias("silver_runs"),
        F.count_if((F.col("layer") == "bronze") & (F.col("failed") == 0)).alias("_bronze_passed"),
        F.max(F.col("appended_twice").cast("int")).alias("_twice"),
    )
    no_silver = (F.col("_bronze_passed") > 0) & (F.col("silver_runs") == 0)
    reason = F.when(no_silver, "no_silver_gate").when(F.col("_twice") == 1, "appended_twice")
    return days.select("dia", "bronze_runs", "silver_runs", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def latest_gate_batch(log: DataFrame) -> DataFrame:
    """The distinct rule rows of the latest gate run of each layer, with an
    ordinal in log order: the batch re-appended by :func:`append_latest_gates`."""
    rows = distinct_rule_rows(log)
    latest = rows.groupBy("layer").agg(F.max("fecha_validacion").alias("fecha_validacion"))
    batch = rows.join(latest, RUN_KEY, "left_semi")
    w = Window.orderBy("first_id")
    return batch.withColumn("ordinal", F.row_number().over(w)).select(*RULE_ROW, "ordinal")


def append_latest_gates(wh) -> DataFrame:
    """Appends the latest gate runs' rule rows to the warehouse's log again,
    with ids max existing id plus 1, 2, ... in log order; the log afterwards."""
    log = wh.read_log()
    wh.append_log(assign_identity(latest_gate_batch(log), ["ordinal"], max_id(log)))
    return wh.read_log()
