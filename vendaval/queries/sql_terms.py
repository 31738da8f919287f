"""SQL expressions and CTEs shared by the DuckDB queries."""

from __future__ import annotations

from collections.abc import Iterable

from vendaval.functions.dates import MONTH_NAMES, WEEKDAY_NAMES
from vendaval.functions.regions import REGION_STATES
from vendaval.functions.tax_id import CHECK_WEIGHTS

_WHITESPACE = r"\t-\r\x{85}\p{Z}"


def union(queries: Iterable[str]) -> str:
    return "\nUNION ALL\n".join(queries)


def strip_whitespace(expr: str) -> str:
    return f"regexp_replace({expr}, '^[{_WHITESPACE}]+|[{_WHITESPACE}]+$', '', 'g')"


def normalize_whitespace(expr: str) -> str:
    return (
        f"trim(regexp_replace(coalesce({expr}, ''), '[{_WHITESPACE}]+', ' ', 'g'), ' ')"
    )


def title_case(expr: str) -> str:
    return rf"""coalesce(array_to_string(
        [if(regexp_matches(run, '\p{{L}}'), upper(run[1]) || lower(run[2:]), run)
         FOR run IN regexp_extract_all({expr}, '\p{{L}}+|\P{{L}}+')], ''), '')"""


def parse_number(expr: str) -> str:
    pattern = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
    parsed = (
        f"try_cast(regexp_extract({strip_whitespace(expr)}, '{pattern}') AS DOUBLE)"
    )
    return f"nullif(nullif({parsed}, 'inf'), '-inf')"


def parse_amount(expr: str) -> str:
    normalized = f"if(contains({expr}, ','), replace(replace({expr}, '.', ''), ',', '.'), {expr})"
    return parse_number(f"regexp_replace({normalized}, '[R${_WHITESPACE}]', '', 'g')")


def parse_timestamp(expr: str, *, allow_t: bool = False) -> str:
    normalized = normalize_whitespace(expr)
    year = "[0-9]{4}"
    part = "[0-9]{1,2}"
    formats = {
        f"{year}-{part}-{part}": "%Y-%m-%d",
        f"{year}/{part}/{part}": "%Y/%m/%d",
        f"{part}/{part}/{year}": "%d/%m/%Y",
        f"{part}-{part}-{year}": "%d-%m-%Y",
        f"{part}/{part}/[0-9]{{2}}": "%d/%m/%y",
    }
    for sep in " T" if allow_t else " ":
        formats[f"{year}-{part}-{part}{sep}{part}:{part}:{part}"] = (
            f"%Y-%m-%d{sep}%H:%M:%S"
        )
    cases = " ".join(
        f"WHEN regexp_full_match({normalized}, '{pattern}') THEN try_strptime({normalized}, '{fmt}')"
        for pattern, fmt in formats.items()
    )
    return f"CASE WHEN contains({expr}, '0000') THEN NULL {cases} END"


def extract_tax_id_digits(expr: str) -> str:
    return f"regexp_replace(coalesce({expr}, ''), '[^0-9]', '', 'g')[:14]"


def tax_id_is_valid(expr: str) -> str:
    digits = extract_tax_id_digits(expr)
    conditions = [f"length({digits}) = 14", f"trim({digits}, {digits}[1]) <> ''"]
    for weights in CHECK_WEIGHTS:
        products = f"[w * (ascii({digits}[i]) - 48) FOR w, i IN {list(weights)}]"
        check_digit = (
            f"if(list_sum({products}) % 11 < 2, 0, 11 - list_sum({products}) % 11)"
        )
        conditions.append(f"ascii({digits}[{len(weights) + 1}]) - 48 = {check_digit}")
    return f"({' AND '.join(conditions)})"


def state_to_region(state: str) -> str:
    cases = " ".join(
        f"WHEN {state} IN {tuple(states.split())} THEN '{region}'"
        for region, states in REGION_STATES.items()
    )
    return f"CASE {cases} ELSE 'OUTROS' END"


def total(expr: str) -> str:
    return f"round(sum(({expr})::DECIMAL(38, 6)), 2)::DOUBLE"


def mean(expr: str) -> str:
    """Build SQL for a mean rounded in integer arithmetic: cents = millionths / (10000 * count)."""
    sum_millionths = f"sum((({expr})::DECIMAL(30, 6) * 1000000)::HUGEINT)"
    divisor = f"(10000 * nullif(count({expr}), 0))"
    return f"(sign({sum_millionths}) * ((2 * abs({sum_millionths}) + {divisor}) // (2 * {divisor})) / 100)"


def format_fixed_point(expr: str, decimals: int) -> str:
    """Build SQL to format a double to `decimals` places, rounding its exact binary value half-even."""
    scaled = f"({expr}) * {2 * 10**decimals}"
    is_tie = f"({expr}) * {2 ** (decimals + 1)} % 1 = 0 AND abs({scaled} % 2) = 1"
    tie_adjustment = (
        f"if({is_tie}, sign({expr}) * (abs({scaled} % 4) - 2) * 0.1e-{decimals}, 0)"
    )
    return f"printf('%.{decimals}f', {expr} + {tie_adjustment})"


SALES_COUNT = "count(*) AS qtd_vendas"
TOTAL_REVENUE = f"{total('valor')} AS receita_total"
AVG_TICKET = f"{mean('valor')} AS ticket_medio"
AVG_RATING = f"{mean('avaliacao')} AS avaliacao_media"

BUSINESS_TEXT_COLUMNS = f"""{title_case(normalize_whitespace("nome"))} AS nome, {normalize_whitespace("categoria")} AS categoria,
    {normalize_whitespace("setor")} AS setor, {normalize_whitespace("cidade")} AS cidade, upper({normalize_whitespace("estado")}) AS estado,
    {normalize_whitespace("endereco")} AS endereco"""

# CTEs that build the star schema from the raw feeds: from scratch (`new_*`) and merged with stored tables.
WITH_FEEDS = f"""
WITH first_businesses AS (
    FROM raw_businesses WHERE business_id IS NOT NULL
    QUALIFY seq = min(seq) OVER (PARTITION BY business_id)),
first_sales AS (
    FROM raw_transactions WHERE transaction_id IS NOT NULL
    QUALIFY seq = min(seq) OVER (PARTITION BY transaction_id)),
businesses AS (
    SELECT business_id, * EXCLUDE (business_id) REPLACE (
        {BUSINESS_TEXT_COLUMNS},
        if({tax_id_is_valid("cnpj")}, {extract_tax_id_digits("cnpj")}, NULL) AS cnpj,
        ({parse_timestamp("data_abertura")})::DATE AS data_abertura,
        {parse_number("num_funcionarios")} AS num_funcionarios)
    FROM first_businesses),
typed_sales AS (
    SELECT transaction_id, seq, business_id, {parse_timestamp("data_venda")} AS data_venda,
        {parse_amount("valor")} AS valor, {parse_number("quantidade")} AS quantidade,
        upper({normalize_whitespace("forma_pagamento")}) AS forma_pagamento, upper({normalize_whitespace("canal")}) AS canal,
        if({parse_number("avaliacao")} BETWEEN 1 AND 5, {parse_number("avaliacao")}, NULL) AS avaliacao
    FROM first_sales),
valid_sales AS (FROM typed_sales WHERE data_venda IS NOT NULL AND valor > 0),
accepted AS (FROM valid_sales SEMI JOIN raw_businesses USING (business_id)),
new_dim_category AS (
    SELECT row_number() OVER (ORDER BY categoria) AS category_key, categoria,
        arg_min(setor, seq) AS setor
    FROM businesses GROUP BY categoria),
new_dim_time AS (
    SELECT strftime(data, '%Y%m%d')::BIGINT AS date_key, data, year(data)::INT AS ano,
        month(data)::INT AS mes, day(data)::INT AS dia, quarter(data)::INT AS trimestre,
        (isodow(data) - 1)::INT AS dia_semana, {list(MONTH_NAMES)}[month(data)] AS nome_mes,
        {list(WEEKDAY_NAMES)}[isodow(data)] AS nome_dia_semana,
        (isodow(data) > 5)::INT AS fim_semana
    FROM (SELECT DISTINCT data_venda::DATE AS data FROM accepted)),
new_dim_business AS (
    SELECT row_number() OVER (ORDER BY seq) AS business_key, business_id, nome, cnpj, categoria,
        category_key AS categoria_key, cidade, estado, {state_to_region("estado")} AS regiao, endereco,
        data_abertura,
        if(num_funcionarios % 1 = 0, try_cast(num_funcionarios AS INT), NULL) AS num_funcionarios,
        email, telefone
    FROM businesses JOIN new_dim_category USING (categoria)),
keyed_sales AS (
    SELECT row_number() OVER (ORDER BY seq) AS sale_key, transaction_id, business_id,
        strftime(data_venda, '%Y%m%d')::BIGINT AS date_key, valor, quantidade,
        if(quantidade > 0, valor / quantidade, valor) AS ticket_medio,
        forma_pagamento, canal, avaliacao
    FROM accepted),
merged_dim_category AS (
    SELECT *, false AS novo FROM wh_dim_category
    UNION ALL
    SELECT * REPLACE (
        (SELECT coalesce(max(category_key), 0) FROM wh_dim_category)
        + row_number() OVER (ORDER BY category_key) AS category_key), true
    FROM new_dim_category ANTI JOIN wh_dim_category USING (categoria)),
merged_dim_time AS (
    SELECT *, false AS novo FROM wh_dim_time
    UNION ALL
    SELECT *, true FROM new_dim_time ANTI JOIN wh_dim_time USING (date_key)),
merged_dim_business AS (
    SELECT *, false AS novo FROM wh_dim_business
    UNION ALL
    SELECT b.* REPLACE (
        (SELECT coalesce(max(business_key), 0) FROM wh_dim_business)
        + row_number() OVER (ORDER BY business_key) AS business_key,
        category_key AS categoria_key), true
    FROM new_dim_business AS b JOIN merged_dim_category USING (categoria)
    ANTI JOIN wh_dim_business USING (business_id)),
offered_facts AS (
    SELECT sale_key, transaction_id, business_key,
        s.* EXCLUDE (sale_key, transaction_id, business_id)
    FROM keyed_sales AS s JOIN merged_dim_business USING (business_id)),
refreshed_fact AS (
    FROM offered_facts
    UNION ALL
    SELECT * EXCLUDE (batch_id) FROM wh_fact_sales WHERE NOT EXISTS (FROM accepted))
"""
