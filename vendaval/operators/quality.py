"""Data-quality rules, and the standard suite of 16 checks on the two feeds."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any, ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from vendaval.functions.columns import as_column, constant_array
from vendaval.functions.numbers import parse_amount, parse_number
from vendaval.functions.tax_id import is_valid_tax_id
from vendaval.functions.text import is_filled
from vendaval.operators.cleaning import RATING_RANGE
from vendaval.operators.conform import normalize_headers
from vendaval.operators.joins import union_all

MAX_NULL_SHARE = 0.05

# Core columns of a check result, excluding the display text used in the report.
RESULT_COLUMNS = ("ordem", "check_name", "coluna", "violacoes", "registros", "status")


@dataclass(frozen=True)
class Rule:
    """A data-quality constraint on one column.

    `kind` identifies the rule in configuration. `title` and `detail` are text templates for the
    quality report, formatted with the rule's fields.
    """

    column: str

    kind: ClassVar[str]
    title: ClassVar[str]
    detail: ClassVar[str] = ""

    def tolerated_share(self) -> float | None:
        """Return the maximum fraction of violating rows, or None if no violations are allowed."""
        return None


@dataclass(frozen=True)
class RowRule(Rule):
    """A rule evaluated on each row independently. All row rules share a single scan."""

    def broken(self, table: DataFrame) -> Column:
        raise NotImplementedError


@dataclass(frozen=True)
class ValueRule(Rule):
    """A rule evaluated on row counts per distinct value, treating null as a single value."""

    def violations(self, value_counts: DataFrame) -> DataFrame:
        """Add `broken`, the number of violating rows, to `(value, count)`."""
        raise NotImplementedError


@dataclass(frozen=True)
class Complete(RowRule):
    """Limit the fraction of nulls. Empty strings count as non-null, and an empty table fails."""

    max_null_share: float = MAX_NULL_SHARE

    kind = "completude"
    title = "Completude (sem nulos)"

    def tolerated_share(self) -> float:
        return self.max_null_share

    def broken(self, table: DataFrame) -> Column:
        return F.isnull(as_column(self.column))


@dataclass(frozen=True)
class NonNegative(RowRule):
    """Require numeric values to be non-negative."""

    kind = "nao_negativo"
    title = "Consistência (sem negativos)"
    detail = "valores negativos em {column}"

    def broken(self, table: DataFrame) -> Column:
        return _as_numeric(table, self.column) < 0


@dataclass(frozen=True)
class InRange(RowRule):
    """Require numeric values to be within an inclusive range."""

    low: float
    high: float

    kind = "faixa"
    title = "Faixa válida ({low:.15g}-{high:.15g})"
    detail = "valores fora de [{low:.15g}, {high:.15g}]"

    def broken(self, table: DataFrame) -> Column:
        return ~_as_numeric(table, self.column).between(self.low, self.high)


@dataclass(frozen=True)
class ValidTaxId(RowRule):
    """Require non-blank tax ids to have valid check digits."""

    kind = "cnpj"
    title = "Formato (CNPJ válido)"
    detail = "CNPJs com dígito verificador incorreto"

    def broken(self, table: DataFrame) -> Column:
        return is_filled(self.column) & ~is_valid_tax_id(self.column)


@dataclass(frozen=True)
class Unique(ValueRule):
    """Require the column to have no duplicate values."""

    kind = "unicidade"
    title = "Unicidade (sem duplicados)"
    detail = "coluna {column}"

    def violations(self, value_counts: DataFrame) -> DataFrame:
        return value_counts.withColumn("broken", F.expr("count - 1"))


@dataclass(frozen=True)
class ForeignKey(ValueRule):
    """Require every value to exist in a column of a parent table. Nulls count as violations."""

    parent: DataFrame
    parent_column: str
    wording: str = "registros sem correspondente"

    kind = "referencia"
    title = "Integridade referencial"
    detail = "{wording}"

    def violations(self, value_counts: DataFrame) -> DataFrame:
        parent_keys = self.parent.select(
            as_column(self.parent_column).alias("key")
        ).distinct()
        joined = value_counts.join(parent_keys, F.expr("value = key"), "left")
        return joined.withColumn("broken", F.expr("if(key IS NULL, count, 0)"))


_RULE_KINDS = {
    rule.kind: rule
    for rule in (Complete, NonNegative, InRange, ValidTaxId, Unique, ForeignKey)
}

NumberedRules = Mapping[int, Rule]


def rules_from_config(
    config: Iterable[Mapping[str, Any]], tables: Mapping[str, DataFrame] | None = None
) -> list[Rule]:
    """Build rules from entries such as `{"rule": "faixa", "column": "nota", "low": 1, "high": 5}`.

    Keys other than `rule` are fields of the rule class; `parent` is looked up in `tables`.
    """
    rules = []
    for entry in config:
        fields = dict(entry)
        kind = fields.pop("rule")
        if kind not in _RULE_KINDS:
            raise ValueError(
                f"Unknown rule {kind!r}; choose from {sorted(_RULE_KINDS)}"
            )
        if "parent" in fields:
            fields["parent"] = (tables or {})[fields["parent"]]
        rules.append(_RULE_KINDS[kind](**fields))
    return rules


def run_rules(table: DataFrame, rules: Iterable[Rule], start: int = 1) -> DataFrame:
    """Return one result row per rule, numbered from `start`, skipping rules on missing columns."""
    numbered_rules = dict(enumerate(rules, start))
    return with_check_status(count_violations(table, numbered_rules), numbered_rules)


def count_violations(table: DataFrame, rules: NumberedRules) -> DataFrame:
    """Return `(ordem, violacoes, registros)` for each rule whose column exists in `table`."""
    applicable_rules = {
        number: rule for number, rule in rules.items() if rule.column in table.columns
    }
    results = [
        rule.violations(
            table.groupBy(as_column(rule.column).alias("value")).count()
        ).selectExpr(
            f"{number} AS ordem",
            "coalesce(sum(broken), 0) AS violacoes",
            "coalesce(sum(count), 0) AS registros",
        )
        for number, rule in applicable_rules.items()
        if isinstance(rule, ValueRule)
    ]
    row_rules = {
        number: rule
        for number, rule in applicable_rules.items()
        if isinstance(rule, RowRule)
    }
    if row_rules or not results:
        violation_counts = F.array(
            [F.count_if(rule.broken(table)) for rule in row_rules.values()]
        )
        counts_by_rule = F.map_from_arrays(
            constant_array(list(row_rules), "int"), violation_counts.cast("array<long>")
        )
        aggregated = table.agg(
            counts_by_rule.alias("found"), F.expr("count(*) AS registros")
        )
        results.append(
            aggregated.selectExpr("explode(found) AS (ordem, violacoes)", "registros")
        )
    return union_all(results)


def with_check_status(violation_counts: DataFrame, rules: NumberedRules) -> DataFrame:
    """Add rule metadata, PASS or FAIL status and report text to the violation counts."""
    descriptions = constant_array(
        [_describe_rule(rule) for rule in rules.values()],
        "struct<regra string, check_name string, coluna string, tolerated double, "
        "limite string, detalhe string>",
    )
    rule_lookup = F.map_from_arrays(constant_array(list(rules), "int"), descriptions)
    violation_rate = "try_divide(violacoes, registros)"
    is_strict = "rule.tolerated IS NULL"
    return violation_counts.withColumn(
        "rule", F.element_at(rule_lookup, F.col("ordem"))
    ).selectExpr(
        "ordem",
        "rule.regra",
        "rule.check_name",
        "rule.coluna",
        "violacoes",
        "registros",
        f"if(if({is_strict}, violacoes = 0, {violation_rate} <= rule.tolerated), 'PASS', 'FAIL') AS status",
        f"if({is_strict}, string(violacoes), format_number({violation_rate} * 100, 2) || '%') AS valor",
        "rule.limite",
        f"if({is_strict}, rule.detalhe, violacoes || ' de ' || registros || ' registros') AS detalhe",
    )


def check_completeness(
    table: DataFrame,
    columns: Sequence[str] | None = None,
    limit: float = MAX_NULL_SHARE,
) -> DataFrame:
    """Check the fraction of nulls in the given columns, defaulting to all columns."""
    names = table.columns if columns is None else columns
    return run_rules(table, [Complete(name, limit) for name in names])


def business_rules() -> dict[int, Rule]:
    """Return checks 1 to 8 of the standard suite."""
    required_cols = ("business_id", "nome", "cnpj", "categoria", "cidade", "estado")
    return dict(
        enumerate(
            [*map(Complete, required_cols), Unique("business_id"), ValidTaxId("cnpj")],
            1,
        )
    )


def sale_rules(businesses: DataFrame | None) -> dict[int, Rule]:
    """Return checks 9 to 16 of the standard suite, for the output of `with_numeric_amount`."""
    rules: list[Rule] = [
        *map(Complete, ("transaction_id", "business_id", "data_venda", "valor")),
        Unique("transaction_id"),
        NonNegative("valor_num"),
        InRange("avaliacao", *RATING_RANGE),
    ]
    if businesses is not None:
        message = "transações sem negócio correspondente"
        rules.append(ForeignKey("business_id", businesses, "business_id", message))
    return dict(enumerate(rules, len(business_rules()) + 1))


def with_numeric_amount(sales: DataFrame) -> DataFrame:
    """Add `valor_num`, the numeric amount, whether `valor` is a raw string or already parsed."""
    if "valor" not in sales.columns:
        return sales
    amount = parse_amount("valor") if _is_text(sales, "valor") else F.col("valor")
    return sales.withColumn("valor_num", amount)


def run_standard_suite(
    businesses: DataFrame | None = None, transactions: DataFrame | None = None
) -> DataFrame:
    """Run the 16 standard checks on raw or cleaned feeds, skipping any that need a missing feed."""
    if businesses is None and transactions is None:
        raise ValueError("The quality suite needs at least one of the two feeds")
    table_rules = []
    if businesses is not None:
        businesses = normalize_headers(businesses)
        table_rules.append((businesses, business_rules()))
    if transactions is not None:
        sales = with_numeric_amount(normalize_headers(transactions))
        table_rules.append((sales, sale_rules(businesses)))
    violation_counts = union_all(
        count_violations(table, rules) for table, rules in table_rules
    )
    all_rules = {
        number: rule for _, rules in table_rules for number, rule in rules.items()
    }
    return with_check_status(violation_counts, all_rules)


def _describe_rule(rule: Rule) -> dict[str, Any]:
    threshold = rule.tolerated_share()
    return {
        "regra": rule.kind,
        "check_name": rule.title.format(**vars(rule)),
        "coluna": rule.column,
        "tolerated": threshold,
        "limite": "0" if threshold is None else f"≤ {threshold * 100:g}%",
        "detalhe": rule.detail.format(**vars(rule)),
    }


def _is_text(table: DataFrame, column: str) -> bool:
    return isinstance(table.schema[column].dataType, StringType)


def _as_numeric(table: DataFrame, column: str) -> Column:
    """Convert the column to numeric, returning null for NaN and unparseable strings."""
    if _is_text(table, column):
        return parse_number(column)
    return F.nanvl(as_column(column).cast("double"), F.lit(None))
