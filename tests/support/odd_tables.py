"""Small tables containing edge cases. All added rows and malformed text are synthetic test data."""

import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

MODEL_TABLES = ("logistic_terms", "forest_nodes")

# The last two strings sort differently by code point than by UTF-16 code unit.
EDGE_CASE_STRINGS = [
    "",
    " ",
    "it's",
    "back\\slash",
    "${env:HOME}",
    "`tick`",
    "a=b",
    "line\nbreak",
    "NULL",
    "～",
    "\U0001f600",
]

BANK_HEADER = (
    "id,age,job,marital,education,default,balance,housing,loan,contact,day,month,duration,campaign,pdays,previous,"
    "poutcome,deposit"
)
BANK_ROW_SUFFIX = "widowed,degree,no,9,yes,no,mobile,26,oct,119,1,-1,0,first time,no"
BANK_FILES = {
    1: [
        BANK_HEADER,
        f'+7,"041"," a ""b"", c ",{BANK_ROW_SUFFIX}',
        f'8,"","",{BANK_ROW_SUFFIX}',
        f"9223372036854775807,-2147483648,x,{BANK_ROW_SUFFIX}",
        f"9223372036854775808,1,x,{BANK_ROW_SUFFIX}",
        f"9,2147483648,x,{BANK_ROW_SUFFIX}",
        f"10, 4,x,{BANK_ROW_SUFFIX}",
        f"11,٤,x,{BANK_ROW_SUFFIX}",
        f"12,4 ,x,{BANK_ROW_SUFFIX}",
        f",4,x,{BANK_ROW_SUFFIX}",
        "",
        " ",
        BANK_HEADER,
    ],
    2: ['"Job","ID",in_default,"a,b"', '"""",5,yes,1e400', '",",6,no,-.5', "x,7,,3."],
    3: ["age,job", "4,x"],
    4: [BANK_HEADER],
    5: ["id", "", '""', "99999999999999999999"],
}
CARD_FILES = {
    1: [
        "t,a,b,y",
        '1,-.75,"2.",1',
        "2,NaN,Infinity,",
        "3,1e39,1e-60,0",
        "4, 1,1f,x",
        "5,16777217,3.4028235e38,+1",
        '6,"1,5",0x10,1',
        "7,1,2",
        "t,a,b,y",
        "T,A,B,Y",
        "",
    ],
    2: ["t,y", "1,0"],
}
SHOP_HEADER = (
    "Member Id,Store Id,Email,Address,Avg Session Length,Time on App,Time on Website,Length of Membership,"
    "Yearly Amount Spent"
)
SHOP_FILES = [
    SHOP_HEADER,
    f'{SHOP_HEADER}\r\n1,x, A@b.example ,"one\r\n\r\n""two"",\n2,3,4,5,6,7,8,9,10",20,"15",.35e2,4.,600'
    + '\r\n\r\n2,3,,"",,,,,',
    f"{SHOP_HEADER}\nnone,1,e,a,21,14,36,5,700\n3,1,e,a,1e999,NaN,1 ,2,3\n4,1,e,a,1,2,3,4\n5,1,e,a,1,2,3,4,5,6\n",
    f'{SHOP_HEADER}\n6,1,e,"{'long ""road"",\n' * 3000}",22,13,37,3,650\n',
]


def write_edge_case_tables(source_dir: Path, output_dir: Path) -> None:
    transforms = {
        "bank_contacts": _perturb_contacts,
        "bank_arrivals": _perturb_arrivals,
        "card_payments": _perturb_payments,
        "shop_members": _members,
        "bank_csv_lines": lambda rows, _: _lines(rows, BANK_FILES),
        "card_csv_lines": lambda rows, _: _lines(rows, CARD_FILES),
        "shop_csv_files": _perturb_shop_files,
        "logistic_terms": _perturb_terms,
        "forest_nodes": _perturb_nodes,
    }
    for name, transform in transforms.items():
        table = pq.read_table(source_dir / f"{name}.parquet")
        rng = random.Random(name)
        rows = transform(table.to_pylist(), rng)
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), output_dir / f"{name}.parquet"
        )


def write_single_class_tables(
    source_dir: Path, output_dir: Path, row_count: int
) -> None:
    negative_labels = {"deposit": "no", "in_default": "no", "fraud_class": 0}
    for path in source_dir.glob("*.parquet"):
        table = pq.read_table(path)
        if path.stem not in MODEL_TABLES:
            rows = table.to_pandas().dropna().drop_duplicates(table.column_names[0])
            for name in negative_labels.keys() & set(rows):
                rows = rows[rows[name] == negative_labels[name]]
            table = table.take(pa.array(rows.index[:row_count], pa.int64()))
        pq.write_table(table, output_dir / path.name)


def _inject_values(
    rows: list[dict],
    chance: random.Random,
    columns: list[str],
    values: list,
    fraction: float,
) -> None:
    for row in chance.sample(rows, int(fraction * len(rows))):
        row[chance.choice(columns)] = chance.choice(values)


def _perturb_contacts(rows: list[dict], chance: random.Random) -> list[dict]:
    rows = list({row["id"]: row for row in rows}.values())
    base_row = dict(next(row for row in rows if None not in row.values()))
    for row in chance.sample(rows, len(rows) // 3):
        row["branch_id"] = 1
    _inject_values(rows, chance, list(base_row)[1:], [None], 0.2)
    for i, text in enumerate(EDGE_CASE_STRINGS * 2):
        rows.append(
            {
                **base_row,
                "id": -i - 1,
                "job": text,
                "age": 20 + i,
                "branch_id": 9 + i % 3,
            }
        )
        rows[-1]["deposit"] = "yes" if i % 2 or i % 3 == 0 else "no"
    rows.append({**base_row, "id": 2**63 - 1, "branch_id": -5, "age": 0, "balance": 0})
    rows.append({**dict.fromkeys(base_row), "id": -(2**63)})
    return rows + chance.choices(rows, k=100) + [rows[0]] * 30


def _perturb_arrivals(rows: list[dict], chance: random.Random) -> list[dict]:
    rows = list({row["message_id"]: row for row in rows}.values())
    base_row = dict(next(row for row in rows if None not in row.values()))
    _inject_values(rows, chance, list(base_row)[4:], [None], 0.2)
    _inject_values(
        rows, chance, ["job", "loan"], [*EDGE_CASE_STRINGS, "never seen"], 0.1
    )
    midnight = datetime(2025, 3, 10, tzinfo=UTC)
    before_epoch = datetime(1969, 12, 31, 23, 59, 59, 5, tzinfo=UTC)
    timestamps = [
        midnight,
        midnight,
        midnight - timedelta(microseconds=1),
        before_epoch,
    ]
    for i, changed_at in enumerate(timestamps):
        rows.append(
            {
                **base_row,
                "message_id": i,
                "id": -1,
                "changed_at": changed_at,
                "age": 30 + i,
            }
        )
    for i in range(5):
        rows.append(
            {
                **base_row,
                "message_id": 10 + i,
                "id": 50 - i,
                "branch_id": 7,
                "deposit": None,
            }
        )
    for i, balance in enumerate([2**31 - 1, -(2**31)]):
        rows.append(
            {
                **base_row,
                "message_id": 20 + i,
                "id": 60 + i,
                "balance": balance,
                "deposit": None,
            }
        )
    return rows + chance.choices(rows, k=60)


def _perturb_payments(rows: list[dict], chance: random.Random) -> list[dict]:
    feature_cols = list(rows[0])[1:-1]
    for row in rows:
        row["v7"] = 0.1
    _inject_values(rows, chance, ["fraud_class"], [1, 1, 1, 2, None], 0.25)
    _inject_values(rows, chance, ["v1"], [0.0, -0.0], 0.3)
    _inject_values(
        rows, chance, feature_cols, [None, math.nan, math.inf, -math.inf, 1e60], 0.1
    )
    return rows


def _members(rows: list[dict], chance: random.Random) -> list[dict]:
    numeric_cols = list(rows[0])[4:]
    finite_rows = [
        dict(row)
        for row in rows
        if all(
            row[name] is not None and math.isfinite(row[name]) for name in numeric_cols
        )
    ]
    _inject_values(
        rows, chance, numeric_cols, [None, math.nan, math.inf, -math.inf], 0.15
    )
    _inject_values(rows, chance, ["store_id"], [None], 0.05)
    for i, row in enumerate(finite_rows[:15]):
        rows.append({**row, "member_id": -100 - i, "store_id": 2, "time_on_app": 0.1})
        rows.append(
            {
                **row,
                "member_id": -200 - i,
                "store_id": 3,
                "time_on_app": 2 * row["time_on_website"],
            }
        )
    return rows + [
        {**row, "member_id": -300 - i, "store_id": 4}
        for i, row in enumerate(finite_rows[:9])
    ]


def _lines(rows: list[dict], files: dict[int, list[str]]) -> list[dict]:
    extra_rows = [
        {"file_id": file_id, "line_no": line_no, "line_text": text}
        for file_id, lines in files.items()
        for line_no, text in enumerate(lines, 1)
    ]
    headerless_row = {"file_id": 99, "line_no": 2, "line_text": files[1][1]}
    return [*rows, *extra_rows, *extra_rows[::2], headerless_row]


def _perturb_shop_files(rows: list[dict], _chance: random.Random) -> list[dict]:
    return rows + [
        {"file_id": i, "file_name": f"{i}.csv", "file_text": text}
        for i, text in enumerate(SHOP_FILES)
    ]


def _perturb_terms(rows: list[dict], _chance: random.Random) -> list[dict]:
    latest_model_id = max(row["model_id"] for row in rows)
    noop_terms = [
        ("no_such_column", None),
        ("job", None),
        ("age", "30"),
        ("branch_id", None),
    ]
    extra_terms = [
        *noop_terms,
        *(("job", text) for text in EDGE_CASE_STRINGS),
        ("contact_month", "mar"),
    ]
    return rows + [
        {
            "term_id": -i,
            "model_id": latest_model_id,
            "feature": feature,
            "category": category,
            "weight": i / 16,
        }
        for i, (feature, category) in enumerate(extra_terms, 1)
    ]


def _perturb_nodes(rows: list[dict], chance: random.Random) -> list[dict]:
    for row in rows:
        row["tree_no"] = 3 * row["tree_no"] + 2
        if row["threshold"] is not None:
            row["threshold"] = float(math.floor(row["threshold"]))
    _inject_values(rows, chance, ["feature", "threshold", "category"], [None], 0.08)
    return rows
