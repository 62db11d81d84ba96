"""Test data builders. All people, cards, passports and corrupt files are synthetic."""

from __future__ import annotations

import io
from datetime import date, datetime, time, timedelta
from pathlib import Path
from random import Random
from xml.sax.saxutils import escape
from zipfile import ZipFile

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from cardvigil.runtime.frames import create_local_df
from cardvigil.specs import ACCOUNTS, BANK_DIMENSIONS, CARDS, CLIENTS, FEEDS, Columns

TRANSACTION_HEADER = (
    "transaction_id;transaction_date;amount;card_num;oper_type;oper_result;terminal"
)
MICROSECOND = timedelta(microseconds=1)

_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_ARROW_TYPES = {
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
}


def day(day_number: int) -> date:
    """Return the given day of February 2024, rolling over into later months if out of range."""
    return date(2024, 1, 31) + timedelta(day_number)


def make_timestamp(day_number: int, time_of_day: str = "12:00") -> datetime:
    return datetime.combine(day(day_number), time.fromisoformat(time_of_day))


def create_df(spark: SparkSession, columns: Columns, rows: list[dict]) -> DataFrame:
    return create_local_df(
        spark, [[row.get(name) for name in columns] for row in rows], columns
    )


def delivered(spark: SparkSession, feed: str, rows: list[dict]) -> DataFrame:
    return create_df(spark, FEEDS[feed].delivery_columns, rows)


def make_transaction(
    key: str | None,
    event_time: datetime | None,
    sent: int,
    amount: str | None = "10,00",
    **overrides,
) -> dict:
    defaults = {
        "card_num": "card",
        "oper_type": "PAYMENT",
        "oper_result": "SUCCESS",
        "terminal": "T1",
    }
    return (
        {
            "transaction_id": key,
            "transaction_date": event_time,
            "amount": amount,
            "file_date": day(sent),
        }
        | defaults
        | overrides
    )


def terminal(key: str | None, city: str | None, sent: int, **overrides) -> dict:
    defaults = {"terminal_type": "POS", "terminal_address": "Main St"}
    return (
        {"terminal_id": key, "terminal_city": city, "file_date": day(sent)}
        | defaults
        | overrides
    )


def entry(passport: str | None, entry_day: int | None, sent: int) -> dict:
    return {
        "passport": passport,
        "entry_date": entry_day and day(entry_day),
        "file_date": day(sent),
    }


def create_single_client_bank(
    spark: SparkSession, valid_to: date | None = None, **client_overrides
) -> dict[str, DataFrame]:
    """Create bank source tables for a single client with passport 'pass' and card 'card'."""
    rows = {
        "clients": {
            "client_id": "client",
            "last_name": "Doe",
            "passport_num": "pass",
            "phone": "phone",
        }
        | client_overrides,
        "accounts": {"account": "account", "client": "client", "valid_to": valid_to},
        "cards": {"card_num": "card ", "account": "account"},
    }
    return {
        spec.name: create_df(spark, spec.source_columns, [rows[spec.name]])
        for spec in BANK_DIMENSIONS
    }


def write_files(folder: Path, files: dict[str, bytes | str]) -> None:
    for path, content in files.items():
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_bytes(
            content.encode() if isinstance(content, str) else content
        )


def create_files_df(spark: SparkSession, files: dict[str, bytes | str]) -> DataFrame:
    rows = [
        (path, content.encode() if isinstance(content, str) else content)
        for path, content in files.items()
    ]
    return create_local_df(spark, rows, {"file_path": "string", "file_bytes": "binary"})


def build_workbook_from_xml(rows_xml: str, shared_strings_xml: str = "") -> bytes:
    """Build an XLSX workbook whose first sheet is stored as sheet2.xml, with an empty decoy in sheet1.xml."""

    def build_relationships_xml(**targets: tuple[str, str]) -> str:
        relationships = (
            f'<Relationship Id="{rel_id}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
            for rel_id, (rel_type, target) in targets.items()
        )
        return (
            f'<Relationships xmlns="urn:links">{"".join(relationships)}</Relationships>'
        )

    sheets = (
        '<sheets><sheet name="List" r:id="b"/><sheet name="Draft" r:id="a"/></sheets>'
    )
    parts = {
        "_rels/.rels": build_relationships_xml(a=("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_RELATIONSHIPS_NS}">{sheets}</workbook>',
        "xl/_rels/workbook.xml.rels": build_relationships_xml(
            a=("worksheet", "worksheets/sheet1.xml"),
            b=("worksheet", "/xl/worksheets/sheet2.xml"),
            c=("sharedStrings", "sharedStrings.xml"),
        ),
        "xl/worksheets/sheet1.xml": f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData/></worksheet>',
        "xl/worksheets/sheet2.xml": f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>{rows_xml}</sheetData></worksheet>',
        "xl/sharedStrings.xml": f'<sst xmlns="{_SPREADSHEET_NS}">{shared_strings_xml}</sst>',
    }
    buffer = io.BytesIO()
    with ZipFile(buffer, "w") as package:
        for name, text in parts.items():
            package.writestr(name, text)
    return buffer.getvalue()


def build_workbook(*rows) -> bytes:
    """Build an XLSX workbook from rows of strings and numbers, omitting cells that are None."""

    def build_cell_xml(address: str, value) -> str:
        if isinstance(value, str):
            return f'<c r="{address}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
        return "" if value is None else f'<c r="{address}"><v>{value}</v></c>'

    return build_workbook_from_xml(
        "".join(
            f"<row>{''.join(build_cell_xml(f'{column}{row_number}', value) for column, value in zip('ABCDEF', row))}</row>"
            for row_number, row in enumerate(rows, start=1)
        )
    )


def write_table(folder: Path, name: str, columns: Columns, rows: list[dict]) -> None:
    schema = pa.schema(
        {column: _ARROW_TYPES[dtype] for column, dtype in columns.items()}
    )
    pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")


def write_edge_case_tables(folder: Path, seed: int) -> None:
    """Write a full set of source tables dominated by edge cases.

    Columns have low cardinality, timestamps cluster around midnight and fall on rule boundaries,
    nullable columns are often null, and one skewed card has a third of the transactions.
    """
    rng = Random(seed)

    def pick(*values, null_rate: float = 0.06):
        return None if rng.random() < null_rate else rng.choice(values)

    cards = [f"card {i}" for i in range(12)]
    passports = [f"pass {i}" for i in range(18)]
    terminals = [f"T{i}" for i in range(8)]
    days = [day(i) for i in range(12, 19)]
    expiry_dates = [
        *days,
        day(32),
        day(62),
        day(63),
        day(900),
        day(900),
        day(900),
        day(900),
    ]

    dimension_values = {
        CLIENTS: (
            [f"K{i}" for i in range(14)],
            {
                "last_name": [
                    "Ёлкин",
                    "ёлкин ",
                    "ЁЛКИНА",
                    "Елкин",
                    "Лёкин",
                    "лкин",
                    "",
                ],
                "first_name": ["Ян", " ЯН", "Ян", "Яна"],
                "patronymic": ["Ильич", ""],
                "date_of_birth": [date(1980, 1, 1)],
                "passport_num": passports,
                "passport_valid_to": expiry_dates,
                "phone": [*(f"phone {i}" for i in range(60)), "pass 1"],
            },
        ),
        ACCOUNTS: (
            [f"A{n}" for n in range(12)],
            {"valid_to": expiry_dates, "client": [f"K{n}" for n in range(15)]},
        ),
        CARDS: (
            [*cards, " card 0", "card 0 ", "card 1 ", " "],
            {"account": [f"A{n}" for n in (0, 0, *range(13))]},
        ),
    }
    for spec, (keys, choices) in dimension_values.items():
        state = {
            key: {name: pick(*values) for name, values in choices.items()}
            for key in keys
        }
        snapshot_rows = []
        for extract_date in (*days[::2], None):
            for key, row in state.items():
                if rng.random() < 0.5:
                    changed_column = rng.choice(list(choices))
                    row[changed_column] = pick(*choices[changed_column], null_rate=0.15)
                updated_at = (
                    None
                    if extract_date == days[0]
                    else pick(*(make_timestamp(i) for i in range(12, 19)))
                )
                if rng.random() < 0.92:
                    snapshot_rows.append(
                        {
                            spec.source_names[spec.key]: key,
                            **row,
                            "update_dt": updated_at,
                            "extract_date": extract_date,
                        }
                    )
        extracts = [row for row in snapshot_rows if row["extract_date"]]
        write_table(
            folder,
            f"{spec.name[:-1]}_extracts",
            {**spec.source_columns, "extract_date": "date"},
            extracts,
        )
        write_table(
            folder,
            f"bank_{spec.name}",
            spec.source_columns,
            [row for row in snapshot_rows if not row["extract_date"]],
        )

    transactions = []
    for _ in range(260):
        card = pick(*cards, *["card 0"] * 6, " card 1", "\tcard 2", "", "unknown")
        event_time = make_timestamp(rng.randrange(13, 19), "00:00") + timedelta(
            minutes=5 * rng.randrange(-40, 40)
        )
        amount = 40
        for _ in range(rng.choice([1, 1, 2, 5, 7, 12])):
            event_time += (
                timedelta(minutes=rng.choice([0, 0, 1, 4, 5, 5, 10]))
                + pick(*[0] * 9, 1, null_rate=0) * MICROSECOND
            )
            amount -= rng.choice([1, 1, 1, 1, 1, 1, 1, 0])
            row = make_transaction(
                pick(
                    *[str(len(transactions))] * 20,
                    str(rng.randrange(len(transactions) + 1)),
                    "9" * 12,
                    null_rate=0.01,
                ),
                pick(event_time, null_rate=0.02),
                sent=min(
                    event_time.day + rng.choice([0] * 12 + [1, 1, 3, -1, -2]),
                    days[-1].day,
                ),
                amount=pick(
                    *[f"{amount},5"] * 30, f"-{amount}.495 RUB", "1.2,3", null_rate=0.02
                ),
                card_num=card,
                oper_type=pick("PAYMENT", "PAYMENT", "WITHDRAW"),
                oper_result=pick(
                    *["REJECT"] * 8, *["SUCCESS"] * 5, "reject", null_rate=0.02
                ),
                terminal=pick(*terminals, *["T0"] * 30, "T9"),
            )
            transactions.append(row)
            if rng.random() < 0.12:
                duplicate_overrides = {
                    "amount": pick(row["amount"], row["amount"], "7"),
                    "file_date": row["file_date"] + timedelta(pick(0, 1, null_rate=0)),
                }
                transactions.append(row | duplicate_overrides)
    boundary_rows = [
        make_transaction("first", datetime.min, 14, card_num="card 0"),
        make_transaction("last", datetime.max, 15, card_num="card 0"),
    ]
    write_table(
        folder,
        "card_transactions",
        FEEDS["transactions"].delivery_columns,
        transactions + boundary_rows,
    )

    terminal_rows = [
        terminal(
            pick(key),
            pick("Омск", "Омск", "Омск", "Тула", "ОМСК"),
            file_date.day,
            terminal_type=pick(*["POS"] * 9, "LONG"),
        )
        for file_date in days
        for key in terminals
        for _ in range(rng.choice([0, 1, 1, 1, 2]))
    ]
    write_table(
        folder, "terminal_lists", FEEDS["terminals"].delivery_columns, terminal_rows
    )

    blacklist_rows = [
        entry(
            pick(*passports[:9], "x" * 16), pick(13, 15, 17, 25), rng.choice(days).day
        )
        for _ in range(25)
    ]
    write_table(
        folder,
        "passport_blacklist",
        FEEDS["blacklist"].delivery_columns,
        blacklist_rows + blacklist_rows[:8],
    )

    labels = [
        {
            "transaction_id": str(key),
            "review_date": rng.choice(days),
            "is_fraud": rng.random() < 0.1,
        }
        for key in rng.sample(range(len(transactions) + 9), 300)
    ]
    write_table(
        folder,
        "review_labels",
        {"transaction_id": "string", "review_date": "date", "is_fraud": "boolean"},
        labels,
    )

    write_table(
        folder,
        "inbox_files",
        {"file_path": "string", "file_bytes": "binary"},
        _build_inbox_files(rng, transactions, terminal_rows, blacklist_rows),
    )


def _build_inbox_files(
    rng: Random,
    transactions: list[dict],
    terminal_rows: list[dict],
    blacklist_rows: list[dict],
) -> list[dict]:
    """Build inbox files for two offices that resend much of the data two days later, plus files with invalid paths."""
    files = {
        name: b"stray"
        for name in (
            "transactions_01022024.txt",
            "data/north/transactions_30022024.txt",
            "data/north/transactions_01010000.txt",
            "data/north/terminals_15022024.xlsx.backup",
            "data/15022024/Transactions_15022024.txt",
            "data/north/transactions_15022024-txt",
        )
    }
    shift = timedelta(days=2)
    for file_date in (day(15), day(16), day(18)):
        for office_index, office in enumerate(["north", "south/01012020"]):
            daily_rows = [
                [row for row in rows[office_index::2] if row["file_date"] == file_date]
                for rows in (transactions, terminal_rows, blacklist_rows)
            ]
            lines = [TRANSACTION_HEADER]
            for row in daily_rows[0]:
                shifted_row = row | {
                    "transaction_id": row["transaction_id"]
                    and rng.choice(["N"] * 9 + [""]) + row["transaction_id"],
                    "transaction_date": row["transaction_date"]
                    and row["transaction_date"] + shift,
                }
                lines.append(
                    ";".join(
                        str(shifted_row[name] or "")
                        for name in TRANSACTION_HEADER.split(";")
                    )
                )
            date_suffix, columns = f"{file_date + shift:%d%m%Y}", list(
                FEEDS["terminals"].columns
            )
            files[f"data/{office}/transactions_{date_suffix}.txt"] = "\n".join(
                lines
            ).encode()
            files[f"data/{office}/terminals_{date_suffix}.xlsx"] = build_workbook(
                columns, *([row[n] for n in columns] for row in daily_rows[1])
            )
            if daily_rows[2]:
                sheet_rows = (
                    [
                        row["entry_date"] and str(row["entry_date"] + shift),
                        row["passport"],
                    ]
                    for row in daily_rows[2]
                )
                files[f"data/{office}/passport_blacklist_{date_suffix}.xlsx"] = (
                    build_workbook(["date", "passport"], *sheet_rows)
                )
    return [
        {"file_path": path, "file_bytes": content} for path, content in files.items()
    ]
