"""Small synthetic tables covering edge cases: nulls, duplicates, ties and malformed text.

Amounts are short binary fractions, so sums are exact and ties are consistent across engines.
"""

import random
from datetime import date, timedelta

from tests.builders import HEADER, make_arrival_time, make_position

RULES = {
    "Alder": "dd-MM-yyyy",
    "alder": "MM-dd-yyyy",
    "Birch & Co+": "yyyyMMdd",
    "Cèdre": "dd_MM_yyyy",
    'Elm, "the" tall': "MM_dd_yyyy",
    "Ｆir": "yyyy-MM-dd",
    "𝔊inkgo": "yyyy-MM-dd",
    "Hazel": None,
    "Ivy": "dd.MM.yyyy",
    "Silent": "yyyyMMdd",
}
FUNDS = list(RULES)[:-1]
MONTHS = [
    (2023, 10),
    (2023, 11),
    (2023, 12),
    *((2024, month) for month in (1, 2, 3, 5, 8, 9, 10)),
]
TYPES = ["Equities"] * 4 + ["Government Bond", "Government Bonds", "equities", "", None]
SYMBOLS = [f"S{number}" for number in range(10)]
ISINS = [f"XB{number}" for number in range(4)]
SEDOLS = [f"D{number}" for number in range(3)]
EDGE_CASE_CODES = [None, None, "", " S1 ", "s2", "XB1", "NEVER", 'Q"1,2', "Ｚ", "𝔷"]
NAMES = [
    None,
    "",
    "Oak Mills",
    " OAK MILL ",
    "Oak Hills",
    "oak mils ltd",
    'Yew, "B"',
    "Öl AG",
    "öl ag",
    "x" * 5000,
]
PRICES = [8.0, 8.0, 8.0, 8.03125, 10.0, 10.0, 16.5, 800.0, 0.0, -2.0, None]
AMOUNTS = [1.0, 2.0, 2.0, 64.5, 1000.0, -1.0, -2.0, 0.0, None]
NUMERIC_STRINGS = [
    "8",
    "10.0",
    "+.5",
    "-2.",
    "1.5E+03",
    "",
    "N/A",
    '"1,234.50"',
    "(12.00)",
    " 7",
    "NaN",
]


def _generate_positions(rng: random.Random) -> list[tuple]:
    def generate_row(fund: str, month: tuple[int, int]) -> tuple:
        return make_position(
            fund,
            rng.choice(SYMBOLS + EDGE_CASE_CODES + [None] * 8),
            month,
            financial_type=rng.choice(TYPES),
            security_identifier=rng.choice(ISINS + SEDOLS + [None] * 4 + [""]),
            security_name=rng.choice(NAMES),
            price=rng.choice(PRICES),
            **{
                name: rng.choice(AMOUNTS)
                for name in ("quantity", "realised_pl", "market_value")
            },
        )

    reports = [
        (fund, month) for fund in FUNDS[:5] for month in MONTHS if rng.random() < 0.9
    ]
    rows = [
        generate_row(*report)
        for report in reports
        for _ in range(rng.choice([1, 4, 25]))
    ]
    # Two funds with identical holdings, and two more with one and two extra holdings respectively.
    for fund, holding_count in zip(FUNDS[5:], (5, 5, 6, 7), strict=True):
        rows += [
            make_position(fund, symbol, month, price=9.0)
            for month in MONTHS
            for symbol in SYMBOLS[:holding_count]
        ]
    rows += [make_position(fund, "S0", (2024, 6), quantity=0.0) for fund in FUNDS[:2]]
    return rows + rng.sample(rows[:300], 40)


def _generate_quotes(
    rng: random.Random, instrument_ids: list[str], date_formats: list[str]
) -> list[tuple]:
    invalid_dates = [
        None,
        "",
        "soon",
        "2/30/2024",
        "2024-02-30",
        " 1/2/2024",
        "2024-1-2",
        "1/2/24",
        "2024-01-02\n",
    ]
    dates = [date(2023, 9, 1) + timedelta(offset) for offset in range(0, 480, 3)]
    rows = [
        (rng.choice(date_formats).format(day), instrument_id, rng.choice(PRICES))
        for instrument_id in instrument_ids
        for day in rng.choices(dates, k=rng.choice([2, 25, 200]))
    ]
    rows += [(date_formats[0].format(day), "STUCK", 5.0) for day in dates[:12]]
    rows += [
        (text, instrument_ids[0], 1.0)
        for text in (*invalid_dates, "2024-03-15", "3/15/2024")
    ]
    return rows + rng.sample(rows, 30)


def _generate_file_text(rng: random.Random) -> str:
    def generate_line() -> str:
        financial_type = rng.choice(["Equities", "Equities", "Cash", ""])
        name = rng.choice(["", '""', '"Yew, ""B"""', " a\\b "])
        numeric_fields = rng.choices(NUMERIC_STRINGS, k=4)
        fields = [
            financial_type,
            rng.choice(SYMBOLS[:4] + ["", " S1 "]),
            name,
            rng.choice(ISINS + [""]),
        ]
        fields += numeric_fields if rng.random() < 0.4 else ["10", "1", "0", "10"]
        return ",".join(
            (fields + [" desk 1", "spare"])[: rng.choice([8] * 8 + [1, 5, 9, 10])]
        )

    reordered_header = HEADER.replace("PRICE,QUANTITY", "QUANTITY,PRICE")
    header = rng.choice(
        [
            HEADER,
            HEADER.replace("ISIN", " sedol "),
            f"{HEADER},ACCOUNT",
            reordered_header,
            generate_line(),
        ]
    )
    lines = [
        rng.choice([generate_line()] * 8 + ["", "  "])
        for _ in range(rng.choice([0, 3, 12]))
    ]
    newline = rng.choice(["\n", "\r\n"])
    prefix = rng.choice(
        ["", "", "\N{BYTE ORDER MARK}", f" {newline}", f"\N{BYTE ORDER MARK}{newline}"]
    )
    return (
        prefix + newline.join([header, *lines, *lines[:1]]) + rng.choice(["", newline])
    )


def _generate_files(rng: random.Random) -> list[tuple]:
    valid_stems = [
        "Alder.31-10-2024",
        "Fund Alder.30-11-2024",
        "rpt-alder.11-01-2024",
        "Birch%20%26%20Co+.20241130",
        "mend-report C%C3%A8dre .30_09_2024",
        "TT_monthly_Cèdre.31_12_2024",
        'Report-of-Elm, "the" tall.10_31_2024',
        "𝔊inkgo.2024-11-30",
    ]
    invalid_stems = [
        "ALDER.30-11-2024",
        "100%.x",
        "Alder",
        "Alder.31-11-2024",
        "Alder.30-11-2024 01-12-2024",
        "Hazel",
        "Ivy",
    ]
    file_names = [
        f"{stem}{suffix}.csv"
        for stem in valid_stems
        for suffix in ("", " (2)", " [final]", "%20v%4")
    ]
    file_names += [f"{stem}.csv" for stem in invalid_stems]
    contents = ["", "\n  \n", *(_generate_file_text(rng) for _ in range(14))]
    hour_offsets = [0, 0, 14.99, 15, 300, 800, 1500]
    files = [
        (name, make_arrival_time(rng.choice(hour_offsets)), rng.choice(contents))
        for name in file_names
    ]
    return files + [
        (f"{name} again.csv", make_arrival_time(2000), text)
        for name, _, text in files[::5]
    ]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    equities = [
        (
            symbol,
            rng.choice(NAMES),
            rng.choice(["QA", "QB", None]),
            rng.choice(["Ore", "Oil", "Öl", None]),
            None,
        )
        for symbol in rng.choices(SYMBOLS + EDGE_CASE_CODES, k=30)
    ]
    maturities = [
        None,
        date(2024, 3, 31),
        date(2025, 3, 31),
        date(2030, 1, 1),
        date(2054, 6, 30),
    ]
    bonds = [
        (
            isin,
            rng.choice(SEDOLS + ["", None]),
            "Treasury",
            "QC",
            rng.choice([None, -1.0, 0.0, 4.5]),
            maturity,
        )
        for isin in ISINS + [None]
        for maturity in rng.sample(maturities, 2)
    ]
    quoted_symbols = SYMBOLS + [code for code in EDGE_CASE_CODES if code != "NEVER"]
    return {
        "fund_positions": _generate_positions(rng),
        "feed_files": _generate_files(rng),
        "feed_rules": list(RULES.items()),
        "bond_prices": _generate_quotes(rng, ISINS + [None], ["{0:%Y-%m-%d}"]),
        "equity_prices": _generate_quotes(
            rng, quoted_symbols, ["{0.month}/{0.day}/{0.year}", "{0:%m/%d/%Y}"]
        ),
        "equity_reference": equities + equities[:5],
        "bond_reference": bonds + bonds[:3],
    }
