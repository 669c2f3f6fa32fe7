"""Generate random test tables with a high rate of edge cases. All data is synthetic.

Values are drawn from small domains to force key collisions, duplicate rows and timestamp ties.
Feeds skip days, dimension keys appear and disappear between snapshots, and any value may be null.
"""

import random
from datetime import timedelta
from decimal import Decimal

from tests.tables import (
    account,
    make_timestamp,
    card,
    client,
    day,
    debit,
    make_blacklist_entry,
    terminal,
)
from tests.workbook_files import workbook

_DAYS = range(1, 8)
_CARDS = [f"0000 0000 0000 000{n}" for n in range(8)]
_PASSPORTS = [
    "0000 000001",
    "0000000001",
    "0000 000002",
    " 0000 000002",
    "0011 000033",
    "1",
    "",
]
_CITIES = ["Азов", "АЗОВ", "Азов ", "Бор", "Ａ", "\U0001d400", ""]
_TIMES_OF_DAY = [
    "00:00:00",
    "00:00:01",
    "02:10:00",
    "02:30:00",
    "03:10:00",
    "03:30:01",
    "23:59:59",
]
_AMOUNTS = [
    "-5",
    "0",
    "0.01",
    "100",
    "100",
    "700",
    "800",
    "900",
    "1000",
    "999999999999999.99",
]
_RESULTS = ["SUCCESS"] * 4 + ["REJECT"] * 4 + ["PIN_REJECT", "reject", "TIMEOUT"]
_TYPES = (
    ["PAYMENT"] * 5
    + ["WITHDRAW"] * 3
    + ["DEPOSIT", "payment", "WITHDRAW ", "BALANCE_ENQUIRY"]
)
_EDGE_CASE_FIELDS = [
    ["007", '"0""7"', "", "1" * 21],
    ["2024-03-10 02:30:00", '"2024-03-11 23:59:59"', '""', "2024-02-30 00:00:00"],
    ["1046,40", "-7", "", "1.5"],
    [_CARDS[0], f" {_CARDS[1]}", '"a;b"', 'a"b'],
    ["PAYMENT", "WITHDRAW", "", "PAYMENT;"],
    ["SUCCESS", '"REJECT;51"', "ОТКЛОНЕНО", '"open'],
    ["T1", "T2\r", "", "T" * 13],
]


def generate_adversarial_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for all input tables in the format expected by ``deliver``."""
    rng = random.Random(seed)

    def choice_or_null(values):
        return None if rng.random() < 0.08 else rng.choice(values)

    def sample_days():
        return sorted(rng.sample(_DAYS, 5))

    def add_duplicates(rows):
        rows = rows + rng.choices(rows, k=len(rows) // 8)
        return rng.sample(rows, len(rows))

    def generate_snapshots(make_row, keys, **choices):
        def sample_attributes():
            return {name: choice_or_null(values) for name, values in choices.items()}

        attributes_by_key = {key: sample_attributes() for key in [*keys, None]}
        rows = []
        for batch in sample_days():
            for key, attributes in attributes_by_key.items():
                if rng.random() < 0.25:
                    attributes.update(
                        rng.sample(sorted(sample_attributes().items()), 1)
                    )
                if rng.random() < 0.75:
                    rows.append(make_row(batch, key, **attributes))
                if rng.random() < 0.1:
                    rows.append(make_row(batch, key, **sample_attributes()))
        return add_duplicates(rows)

    def generate_transaction(batch):
        event_day = batch + rng.choice([0] * 8 + [-1, -3])
        return debit(
            batch,
            amt=choice_or_null([Decimal(amount) for amount in _AMOUNTS]),
            trans_id=choice_or_null([f"{n:03}" for n in range(400)]),
            trans_date=choice_or_null(
                [
                    make_timestamp(event_day, time_of_day)
                    for time_of_day in _TIMES_OF_DAY
                ]
            ),
            card_num=choice_or_null(
                _CARDS[:1] * 4 + _CARDS + [f" {_CARDS[1]}", f"{_CARDS[2]}\t", ""]
            ),
            oper_type=choice_or_null(_TYPES),
            oper_result=choice_or_null(_RESULTS),
            terminal=choice_or_null([f"T{n}" for n in range(7)]),
        )

    def generate_amount_probes(batch):
        steps = sorted(rng.sample(range(20), rng.randint(2, 6)))
        return [
            debit(
                batch,
                f"12:{step // 4:02}:{step % 4:02}",
                amt=1000 - step // 2,
                card_num=_CARDS[batch % 2],
                oper_result="SUCCESS" if step == steps[-1] else "REJECT",
            )
            for step in steps
        ]

    def generate_batch(batch):
        return [
            generate_transaction(batch) for _ in range(160)
        ] + generate_amount_probes(batch)

    expiry_dates = [day(n) for n in (2, 4, 6, 9, 40, 40)]
    client_ids = [str(n) for n in range(9)]
    account_ids = [f"A{n}" for n in range(9)]
    return {
        "transactions": add_duplicates(
            [row for batch in sample_days() for row in generate_batch(batch)]
        ),
        "blacklist": add_duplicates(
            [
                make_blacklist_entry(
                    batch,
                    choice_or_null(_PASSPORTS),
                    entry_dt=choice_or_null([day(batch), day(batch - 2)]),
                )
                for batch in sample_days()
                for _ in range(rng.randint(1, 2))
            ]
        ),
        "terminals": generate_snapshots(
            terminal,
            [f"T{n}" for n in range(6)],
            city=_CITIES,
            terminal_type=["ATM", "POS"],
        ),
        "clients": generate_snapshots(
            client,
            client_ids,
            last_name=["Тестов", ' "Т", мл.', "Т\r\nт", "Т\\", "Т" * 21],
            patronymic=["Тестович", "", None],
            passport_num=_PASSPORTS,
            passport_valid_to=expiry_dates,
            phone=[f"+0 {n}" for n in range(25)] + ["", "1"],
        ),
        "accounts": generate_snapshots(
            account, account_ids, valid_to=expiry_dates, client=[*client_ids, "x"]
        ),
        "cards": generate_snapshots(
            card,
            [f"{card_num} " for card_num in _CARDS]
            + [_CARDS[0], f"{_CARDS[1]}9", f" {_CARDS[2]}", ""],
            account=[*account_ids, "x"],
            create_dt=[make_timestamp(n) for n in (-9, 0)],
            update_dt=[None, *(make_timestamp(n) + timedelta(hours=n) for n in _DAYS)],
        ),
        "reviews": [
            {
                "review_id": n,
                "trans_id": f"{rng.randrange(400):03}",
                "is_fraud": choice_or_null([n < 9]),
            }
            for n in range(150)
        ],
        **_generate_inbox_tables(rng),
    }


def _generate_inbox_tables(rng: random.Random) -> dict[str, list[dict]]:
    lines, workbooks = [], []
    for folder in ("north", "south/east"):
        for file_date in ("29022024", "01032024", "31022024"):
            csv_lines = [
                ";".join(rng.choices(f, [9, 4, 2, 1])[0] for f in _EDGE_CASE_FIELDS)
                for _ in range(25)
            ]
            path = f"{folder}/transactions_{file_date}.txt{rng.choice([''] * 7 + ['.backup'])}"
            lines += [
                {"file_path": path, "line_no": line_no, "line_text": text}
                for line_no, text in enumerate(
                    ["header", *csv_lines, "", "\r", "\r\r"], 1
                )
            ]
            contents = {
                "terminals": workbook(
                    "terminals", [["T1", "POS", rng.choice(_CITIES)]]
                ),
                "passport_blacklist": workbook(
                    "blacklist", [[45400, rng.choice(_PASSPORTS)]]
                ),
            }
            workbooks += [
                {"file_path": f"{folder}/{prefix}_{file_date}.xlsx", "content": content}
                for prefix, content in contents.items()
                if rng.random() < 0.9
            ]
    return {"lines": lines, "workbooks": workbooks}
