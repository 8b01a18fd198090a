"""Random CSV bodies: Spark parsing equals the brute-force reading of the rules.

The bodies are made up for the test from an alphabet of awkward characters.
"""

from __future__ import annotations

import datetime as dt
import random

from sessionmart.schemas import NAME_GENDER_FILES
from sessionmart.sources import csv_text
from tests.test_csv import expected

ALPHABET = ['a', 'B', ' ', ',', '"', '""', "'", '\r', 'é', '소', '\t', 'x,y', '"q"', '\u3000', '\xa0', '\x1c']


def random_line(rng: random.Random) -> str:
    return "".join(rng.choice(ALPHABET) for _ in range(rng.randint(0, 6)))


def random_body(rng: random.Random) -> str:
    lines = ["name,gender"] + [random_line(rng) for _ in range(rng.randint(0, 6))]
    ends = [rng.choice(["\n", "\r\n", "\n\n"]) for _ in lines]
    body = "".join(line + end for line, end in zip(lines, ends))
    edges = ["", "\n", "  ", "\u3000", "\xa0\n", "\x1f", "\u2028"]
    return rng.choice(edges) + body + rng.choice(edges)


def test_random_bodies(spark):
    rng = random.Random(2024)
    rows = [(f"f{i:04d}.csv", dt.datetime(2021, 1, 1), random_body(rng)) for i in range(400)]
    # Bias some bodies towards two plain fields so that well-formed files occur often.
    rows += [(f"g{i:04d}.csv", dt.datetime(2021, 1, 2),
              "name,gender\n" + "\n".join(f"{random_line(rng).replace(',', '')},{rng.choice('MFU')}"
                                           for _ in range(rng.randint(1, 5))))
             for i in range(200)]
    files = spark.createDataFrame(rows, NAME_GENDER_FILES)
    want_records, want_report, want_literal = expected(rows)
    assert sorted(tuple(r) for r in csv_text.csv_records(files).collect()) == want_records
    assert sorted(tuple(r) for r in csv_text.csv_line_report(files).collect()) == want_report
    assert sorted(tuple(r) for r in csv_text.literal_records(files).collect()) == want_literal
    assert len(want_records) > 100
