"""Profile sections. Each is a single query plan over all columns of the relevant type."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vendaval.functions.columns import constant_array
from vendaval.operators.medians import exact_medians
from vendaval.operators.sketches import distinct_sketch
from vendaval.profiling.sheet import CATEGORICAL, NUMERIC, Sheet

TOP_VALUES = 8
NULL_LABEL = "(vazio)"
MAX_SERIES_POINTS = 90
STRONG_CORRELATION = 0.7
HISTOGRAM_BINS = 20


def summary(sheet: Sheet) -> DataFrame:
    """Return one row of counts: `linhas`, `colunas`, nulls (`nulos_total`) and duplicates (`duplicados`)."""
    columns = sheet.rows.columns
    null_flags = ", ".join(f"{column} IS NULL" for column in columns)
    return (
        sheet.rows.groupBy(*columns)
        .agg(F.count("*").alias("copies"))
        .selectExpr(
            "copies", f"size(array_remove(array({null_flags}), false)) AS nulls"
        )
        .selectExpr(
            "coalesce(sum(copies), 0) AS linhas",
            f"{len(columns)} AS colunas",
            "coalesce(sum(copies * nulls), 0) AS nulos_total",
            "coalesce(sum(copies - 1), 0) AS duplicados",
        )
    )


def numeric_statistics(sheet: Sheet) -> DataFrame:
    """Compute mean, exact median, sum, min, max and sample standard deviation per numeric column.

    Undefined statistics default to 0. `nulos` counts null or unparseable values.
    """
    values_df = sheet.numbers
    stats_df = values_df.groupBy("posicao").agg(
        F.expr("avg(valor) AS media"),
        F.expr("sum(valor) AS soma"),
        F.expr("min(valor) AS min"),
        F.expr("max(valor) AS max"),
        F.expr("stddev_samp(valor) AS desvio"),
        F.expr("count(*) - count(valor) AS nulos"),
    )
    stat_columns = ["media", "mediana", "soma", "min", "max", "desvio"]
    return (
        stats_df.join(
            exact_medians(values_df, size_bound=sheet.row_count), "posicao", "left"
        )
        .select(sheet.name_at(), *stat_columns, "nulos")
        .fillna(0.0, stat_columns)
    )


def histograms(sheet: Sheet, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Count values in equal-width bins (`faixa`) per numeric column, including empty bins.

    The min/max ranges have one row per column, so they are broadcast-joined to the values.
    """
    values_df = sheet.numbers.filter("valor IS NOT NULL")
    ranges_df = values_df.groupBy("posicao").agg(
        F.min("valor").alias("lo"), F.max("valor").alias("hi")
    )
    bin_expr = f"1 + if(lo = hi, 0, int(least(floor({bins} * (valor - lo) / (hi - lo)), {bins - 1})))"
    counts_df = (
        values_df.join(F.broadcast(ranges_df), "posicao")
        .groupBy("posicao", F.expr(f"{bin_expr} AS faixa"))
        .count()
    )
    return (
        ranges_df.withColumn(
            "faixa", F.expr(f"explode(sequence(1, if(lo = hi, 1, {bins})))")
        )
        .join(counts_df, ["posicao", "faixa"], "left")
        .select(
            sheet.name_at(),
            "faixa",
            F.expr(f"lo + (hi - lo) * (faixa - 1) / {bins} AS inicio"),
            F.expr(f"lo + (hi - lo) * faixa / {bins} AS fim"),
            F.expr("coalesce(count, 0) AS contagem"),
        )
    )


def correlations(sheet: Sheet) -> DataFrame:
    """Compute Pearson's `r` for each pair of numeric columns, over rows where both are non-null.

    `pares` counts those rows. `r` is null if either column is constant across them.
    """
    positions = sheet.of_kind(NUMERIC)
    if len(positions) < 2:
        positions = []
    pairs = [
        {"i": i, "j": j, "a": positions[i], "b": positions[j]}
        for i, j in combinations(range(len(positions)), 2)
    ]
    pairs_array = constant_array(pairs, "struct<i int, j int, a int, b int>")
    values_array = F.array([sheet.number_at(position) for position in positions]).cast(
        "array<double>"
    )
    non_null_filter = "FILTER (WHERE x IS NOT NULL AND y IS NOT NULL)"
    # The built-in `corr` fails on a constant column in ANSI mode.
    corr_expr = (
        "try_divide(regr_sxy(y, x), sqrt(regr_sxx(y, x)) * sqrt(regr_syy(y, x)))"
    )
    has_variance = f"min(x) {non_null_filter} < max(x) {non_null_filter} AND min(y) {non_null_filter} < max(y) {non_null_filter}"
    return (
        (sheet.rows if pairs else sheet.rows.limit(0))
        .select(values_array.alias("numbers"))
        .select("numbers", F.inline(pairs_array))
        .selectExpr("a", "b", "numbers[i] AS x", "numbers[j] AS y")
        .groupBy("a", "b")
        .agg(
            F.expr("count(x, y) AS pares"),
            F.expr(f"if({has_variance}, {corr_expr}, NULL) AS r"),
        )
        .select(
            sheet.name_at("a", "coluna_a"),
            sheet.name_at("b", "coluna_b"),
            "pares",
            F.expr("if(abs(r) > 1, signum(r), r) AS r"),
            F.expr(f"coalesce(abs(r) >= {STRONG_CORRELATION}D, false) AS forte"),
        )
    )


def top_values(sheet: Sheet, count: int = TOP_VALUES) -> DataFrame:
    """Return the most frequent values of each categorical column, with their rank in `posicao`.

    Each task keeps only its local top N, so a column of unique IDs never lands in one partition.
    """
    rank = F.row_number().over(
        Window.partitionBy("posicao").orderBy(F.desc("contagem"), "valor")
    )
    return (
        sheet.texts(sheet.of_kind(CATEGORICAL))
        .fillna({"valor": NULL_LABEL})
        .groupBy("posicao", "valor")
        .agg(F.count("*").alias("contagem"))
        .withColumn("rank", rank)
        .filter(F.col("rank") <= count)
        .select(
            sheet.name_at(),
            F.col("rank").alias("posicao"),
            "valor",
            "contagem",
            F.expr(f"try_divide(100 * contagem, {sheet.row_count}) AS pct"),
        )
    )


def time_series(sheet: Sheet, max_points: int = MAX_SERIES_POINTS) -> DataFrame:
    """Count rows per second for each date column, or per month if the series exceeds `max_points`.

    The grain lookup has one row per column, so it is broadcast-joined to the timestamp counts.
    """
    truncated_timestamp = (
        "valor - make_dt_interval(0, 0, 0, extract(SECOND FROM valor) % 1)"
    )
    counts_df = (
        sheet.moments()
        .groupBy("posicao", F.expr(f"{truncated_timestamp} AS moment"))
        .agg(F.count("valor").alias("contagem"))
        .filter("contagem > 0")
        .selectExpr("posicao", "string(moment) AS instante", "contagem")
    )
    grains_df = counts_df.groupBy("posicao").agg(
        F.expr(f"if(count(instante) > {max_points}, 'mes', 'instante') AS grao")
    )
    period = F.expr(
        "if(grao = 'mes', left(instante, length('yyyy-MM')), instante) AS periodo"
    )
    return (
        counts_df.join(F.broadcast(grains_df), "posicao")
        .groupBy("posicao", period, "grao")
        .agg(F.sum("contagem").alias("contagem"))
        .select(sheet.name_at(), "periodo", "grao", "contagem")
    )


def approx_column_stats(sheet: Sheet, accuracy: int = 1000) -> DataFrame:
    """Compute approximate per-column statistics for a large table in one pass and constant memory.

    `nulos` and `numeros` are exact. `distintos` is a HyperLogLog estimate with about 1% error, and
    `mediana` has a relative rank error of at most `1 / accuracy`.
    """
    return (
        sheet.texts(sheet.positions)
        .withColumn("numero", sheet.read_number(F.col("valor")))
        .groupBy("posicao")
        .agg(
            F.expr("count(*) - count(valor) AS nulos"),
            F.expr("count(numero) AS numeros"),
            F.hll_sketch_estimate(distinct_sketch("valor")).alias("distintos"),
            F.percentile_approx("numero", 0.5, accuracy).alias("mediana"),
        )
        .join(
            sheet.spark.range(1, len(sheet.names) + 1).toDF("posicao"),
            "posicao",
            "right",
        )
        .withColumn("posicao", F.col("posicao").cast("int"))
        .select(sheet.name_at(), "nulos", "numeros", "distintos", "mediana")
        .fillna(0, ["nulos", "numeros", "distintos"])
    )
