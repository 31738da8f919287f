"""Small edge-case test dataset. All names, IDs, addresses and malformed values are synthetic."""

from __future__ import annotations

import json
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import TimestampNTZType

from vendaval import schemas
from vendaval.functions.dates import MONTH_NAMES, WEEKDAY_NAMES

TAX_ID = "36181126944279"
OTHER_TAX_ID = "08531574945887"


def parse_feed_rows(*lines: str) -> list[tuple]:
    """Parse pipe-delimited feed rows (`~` is null). `seq` starts negative and increases with gaps."""
    return [
        (7 * index - 10, *(None if cell == "~" else cell for cell in line.split("|")))
        for index, line in enumerate(lines)
    ]


RAW_BUSINESSES = parse_feed_rows(
    f"B1|  d'uro\tbem-feito 24h|{TAX_ID}|MERCEARIA|Abasto|Vila Zarumirá|sp|R. A|5/1/98|7.0|a@x|1",
    "B2|CAFÉ\xa0DO  PORTO|08.531.574/9458-87|LANCHONETE|Comer|Porto Quelemirá| se|~|~|7.5|~|~",
    f"B1|Later Copy|{TAX_ID}|OUTRA|Outro|Outra|RJ|~|2020-01-01|1|~|~",
    "~|No Id|~|SEM|~|~|~|~|~|~|~|~",
    '|empty id|00000000000000|~|~|~|XX|"Casa" 2,\nfundos\\|31/04/2020|vários| A@X |(00) 1111-2222',
    "B2 |Pa\u0303o 🌻 ótimo|36181126944270| ÓTICA |Visão|Vila Zarumirá|AM|~"
    "|0000-01-01|1e10|~|0011112222",
    f"B3|~|{OTHER_TAX_ID}99|MERCEARIA|Outro|Vila  Zarumirá|RS|  |2017-10-15|-1|sem e-mail|1234567",
    "B4|Never Sells| |mercearia|Abasto|~|DF|~|1500-03-01|1e2|sem e-mail|1234567",
    "~|No Id Again|isento|~|~|~|~|~|~|~|~|~",
)

RAW_TRANSACTIONS = parse_feed_rows(
    "T1|B1|2024-02-29|R$ 1.480,50|2|pix  na hora| Balcão|4.5",
    "T2|B1|ontem|10|1|pix|site|4",
    "T3|B2|15/10/2017|0.005|0|~|~|9",
    "T1|B1|2024-02-29|R$ 1.480,50|2|pix  na hora| Balcão|4.5",
    "T2|B2|2024-03-01|10|1|pix|site|4",
    "~|B1|2024-03-01|10|1|pix|site|4",
    "||1-3-2024|+64.|-1|Débito|site| 5 ",
    "T4|~|2024/3/2|5|1|pix|site|NaN",
    "T5|GONE|2024-03-02|5|1|pix|site|0.5",
    "T6|B3|2024-03-02|-R$ 7,5|1|pix|site|~",
    "T7|B3|2024-03-02|1e999|1|pix|site|3",
    "T8|B3|2024-03-02|0|1|pix|site|3",
    "T9|B2 |31/12/69|1,480.50|2f|crédito\xa0à vista|APP|4,5",
    "OLD1|B3| 2025-1-5  3:4:5\t|33.333333333|3|pix||1",
    "T1 |b1|2024-03-02|5|1|pix|site|3",
    "T10|B1|2024-03-02T10:00:00|5|1|pix|site|3",
    "~|~|~|~|~|~|~|~",
    "T11|B1|2023-03-15|.5|~|pix|site|2.5",
    "T11|B1|2023-03-15|.5||pix|site|2.5",
    "T12|B1|2024-03-01|~|1|pix|site|2.5",
)

DIM_CATEGORY = [
    (2, "MERCEARIA", "Antigo"),
    (5, "LANCHONETE", None),
    (9, "LOCADORA", "Lazer"),
]


def make_time_row(day: date) -> tuple:
    names = (MONTH_NAMES[day.month - 1], WEEKDAY_NAMES[day.weekday()])
    date_parts = (day.year, day.month, day.day, (day.month + 2) // 3, day.weekday())
    return (int(f"{day:%Y%m%d}"), day, *date_parts, *names, int(day.weekday() > 4))


_DAYS = "2023-03-14 2023-03-15 2023-11-30 2023-12-31 2024-01-06 2024-02-29 2024-06-03"
DIM_TIME = [make_time_row(date.fromisoformat(day)) for day in _DAYS.split()]


def make_business_row(key: int, business_id: str, **values) -> tuple:
    record = {"business_key": key, "business_id": business_id, **values}
    return tuple(record.get(name) for name in schemas.DIM_BUSINESS.names)


_GROCER = {"categoria": "MERCEARIA", "cidade": "Vila Zarumirá"}
DIM_BUSINESS = [
    make_business_row(
        3, "B2", nome="Nome Antigo", cnpj=OTHER_TAX_ID, categoria_key=2, **_GROCER
    ),
    make_business_row(
        4, "GONE", nome="", categoria_key=5, estado="SP", regiao="SE", **_GROCER
    ),
    make_business_row(
        8, "IDLE", endereco=' "a",\r\nb\\ ', data_abertura=date(1999, 1, 31), email="NA"
    ),
    make_business_row(
        11, "#", cidade="", categoria="SEM SETOR", categoria_key=77, num_funcionarios=0
    ),
    make_business_row(12, "NULLS"),
    make_business_row(
        13, "BIG", nome="Grande", categoria="LANCHONETE", categoria_key=5
    ),
]

FACT_SALES = [
    (
        10 * index,
        transaction_id,
        business_key,
        time_key,
        amount,
        2.0,
        amount,
        payment,
        channel,
        rating,
        "20250102_0",
    )
    for index, (
        transaction_id,
        business_key,
        time_key,
        amount,
        payment,
        channel,
        rating,
    ) in enumerate(
        [
            ("OLD1", 3, 20230314, 1.005, "PIX", "SITE", 2.5),
            ("OLD1", 3, 20230315, 2498.995, "PIX", "SITE", 4.5),
            ("OLD2", 4, 20231231, -0.3, "", None, -0.4),
            ("OLD3", 4, 20240106, None, None, "", 0.4),
            ("OLD4", 11, 20240229, 2500.0, "PIX", "APP", 8.0),
            ("OLD5", 12, 20240229, None, "PIX", "SITE", None),
            ("OLD6", 99, 20231231, 0.3, "DÉBITO", "SITE", 3.0),
            ("OLD7", 13, 20990101, 1250000.0, "DÉBITO", "SITE", 3.49),
            ("", 3, 20240106, 0.0, "PIX", "APP", None),
        ]
    )
]

EXECUTIONS = [
    (1, datetime(2017, 10, 15, 0, 30), "marts", "OK", 0, 1.5, ""),
    (7, None, None, None, None, None, None),
]

_QUOTED_CSV = '\ufeff" Nome ",BUSINESS_ID,extra,categoria\r\n"a ""b"",\r\nc",B1,x,X\r\n'
_RAGGED_CSV = 'valor,transaction_id\n"NA", T3 ,surplus\n \n""\n5" pipe,c:\\\nN/A,#NA'
CSV_DROPS = [
    (1, "businesses.csv", _QUOTED_CSV),
    (
        1,
        "transactions.csv",
        "transaction_id,business_id,data_venda,valor\n\nT1,B1,1/2/24,5\nT2\n",
    ),
    (2, "transactions.csv", _RAGGED_CSV),
    (3, "businesses.csv", "business_id,data_ingestao\n"),
    (
        3,
        "transactions.csv",
        'transaction_id,business_id,data_venda,valor\nT4,B9,2024-1-1,"1,5"',
    ),
    (9, "businesses.csv", ""),
]


def _make_sale(number: int) -> dict:
    return dict(
        transaction_id=f"T{number}", business_id="B9", data_venda="2/2/24", valor="1"
    )


def _make_page(*records: dict) -> str:
    return json.dumps(records)


API_PAGES = [
    (1, "businesses", 0, 2, _make_page({"business_id": "IGNORED"})),
    (1, "transactions", 0, 2, "[]"),
    (
        2,
        "transactions",
        2,
        2,
        _make_page({"transaction_id": "", "valor": "NaN", "canal": None}),
    ),
    (2, "transactions", 0, 2, _make_page(_make_sale(1), _make_sale(4))),
    (2, "transactions", 0, 2, _make_page(_make_sale(1), _make_sale(4))),
    (2, "transactions", 1, 2, _make_page(_make_sale(8))),
    (2, "transactions", 4, 2, None),
    (
        2,
        "businesses",
        0,
        2,
        _make_page({"business_id": "B9", "categoria": " Pão ", "novo": "x"}),
    ),
    (4, "businesses", 0, 1, "[]"),
    (4, "transactions", 0, 1, _make_page(_make_sale(5))),
    (4, "transactions", 2, 1, "[]"),
    (5, "businesses", 0, 5, '{"erro": "ocupado"}'),
    (5, "transactions", 0, 5, _make_page(_make_sale(6))[:-3]),
    (6, "transactions", 0, 5, _make_page(_make_sale(7))),
    (7, "transactions", 3, 5, "[]"),
]

_SHEET_COLUMNS = (
    "dia hora preco dobro queda peso lote quase moeda nada nota raro".split()
)
SHEET_SCHEMA = schemas.struct(
    row_no=schemas.LONG, **dict.fromkeys(_SHEET_COLUMNS, schemas.TEXT)
)


def _make_sheet_row(i: int) -> tuple:
    day = date(2017, 9, 1) + timedelta(days=i % 90)
    return (
        f"{day:%d/%m/%Y}" if i % 2 else day.isoformat(),
        f"2024-{i % 91 % 12 + 1}-01T10:{i % 91 // 12}:00" if i % 50 else "sem data",
        f" {i}.5 " if i % 10 else "inf",
        str(2 * i + i % 3) if i % 7 else None,
        str(-i * i),
        f"{i % 9},5",
        str(i) if i < 210 else f"L{i}",
        str(i % 4) if i % 5 else "x",
        "BRL",
        None,
        (None, "", "(vazio)", " a", "A")[i % 5],
        "7" if i % 2 else "7.0",
    )


UPLOADED_SHEET = [
    (3 * index, *_make_sheet_row(i)) for index, i in enumerate([*range(300), *range(5)])
]

LINEITEM_SCHEMA = schemas.struct(
    l_orderkey=schemas.LONG,
    l_quantity=schemas.DOUBLE,
    l_extendedprice=schemas.DOUBLE,
    l_discount=schemas.DOUBLE,
    l_returnflag=schemas.TEXT,
    l_shipdate=TimestampNTZType(),
)
LINEITEMS = [
    (1, 1.0, 10.0, 0.08, "A", datetime(2017, 10, 15)),
    (1, 1.0, 10.0, 0.08, "A", datetime(2017, 10, 15)),
    (2, 50.5, -1.0, 0.09, None, datetime(1999, 1, 1, 23, 59, 59)),
    (3, None, 0.0, None, "N", None),
]

TABLES = {
    "raw_businesses": (schemas.RAW["businesses"], RAW_BUSINESSES),
    "raw_transactions": (schemas.RAW["transactions"], RAW_TRANSACTIONS),
    "csv_drops": (schemas.DELIVERED_FILES, CSV_DROPS),
    "api_pages": (schemas.API_PAGES, API_PAGES),
    "wh_dim_category": (schemas.DIM_CATEGORY, DIM_CATEGORY),
    "wh_dim_time": (schemas.DIM_TIME, DIM_TIME),
    "wh_dim_business": (schemas.DIM_BUSINESS, DIM_BUSINESS),
    "wh_fact_sales": (schemas.FACT_SALES, FACT_SALES),
    "wh_executions": (schemas.EXECUTIONS, EXECUTIONS),
    "uploaded_sheet": (SHEET_SCHEMA, UPLOADED_SHEET),
    "lineitem": (LINEITEM_SCHEMA, LINEITEMS),
    "orders": (schemas.struct(o_orderkey=schemas.LONG), [(1,), (1,), (None,), (3,)]),
}


def write_test_tables(
    output_dir: Path, *, empty: bool = False, **overrides: list[tuple]
) -> str:
    """Write each table to Parquet in reverse row order. `overrides` replaces rows by table name."""
    for name, (schema, rows) in TABLES.items():
        rows = overrides.get(name, [] if empty else rows)
        records = [dict(zip(schema.names, row, strict=True)) for row in reversed(rows)]
        table = pa.Table.from_pylist(records, to_arrow_schema(schema))
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)
