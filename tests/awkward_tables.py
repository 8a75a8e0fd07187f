"""Small versions of all source tables, covering as many edge cases as their schemas allow.

All data is synthetic, including the deliberately malformed strings and models.
"""

import datetime
import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfcast.columns import FEATURE_COLS, PRICE_COLS, SERIES_KEYS
from shelfcast.sources.schemas import TABLES

NAN, INF = math.nan, math.inf
SKUS = [
    "00123",
    "NA",
    "",
    "tin ",
    "tin",
    'a,"b"\nc',
    "x\r\ny\rz",
    "crème",
    "crème",
    "～",
    "😀",
    "#1\\",
    "null",
]
SKUS += ["\t", "~", "no", "1e3", "2024-01-01", "a: b", "\x85 ", '"', "<<", "="]
STORES = [("o'hara", "web"), ("o'hara", "WEB"), ("#b", "web"), ("", "app")]
SERIES_WITH_NAME_COLLISION = [("acme", "web_x", "1"), ("acme", "web", "x_1")]
ALL_SERIES = [
    (*STORES[i % len(STORES)], sku) for i, sku in enumerate(SKUS)
] + SERIES_WITH_NAME_COLLISION
ALL_SERIES += [
    ("o'hara", "app", "00123"),
    ("#b", "web", "00123"),
    ("unplanned", "web", "NA"),
    ("#b", "web", "～"),
]
MODEL_TYPES = ["linear_regression", "random_forest", "seasonal"]


def day(iso_date: str) -> datetime.date:
    return datetime.date.fromisoformat(iso_date)


WINDOWS = [
    (day("2024-11-01"), day("2024-12-01")),
    (day("2024-11-20"), day("2025-02-01")),
]


def write_table(
    folder: Path, name: str, rows: list[dict], file_name: str | None = None
) -> None:
    schema = to_arrow_schema(StructType.fromDDL(TABLES[name].columns))
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, schema), folder / f"{file_name or name}.parquet"
    )


class EdgeCaseTables:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.tables = {
            "promo_calendar": self._daily(self._promotion),
            "daily_sales": self._daily(self._sales),
            "daily_prices": self._daily(
                lambda: {
                    name: self._number([0.0, 9.5, 12.0, 1200.0]) for name in PRICE_COLS
                }
            ),
            "order_items": self._repeated([self._order_line() for _ in range(1500)]),
            "sales_extract": [self._correction(i) for i in range(400)],
            "store_items": self._repeated(
                [
                    dict(
                        zip(["customer_id", "store_id", "ssku"], self._keys(s).values())
                    )
                    for s in ALL_SERIES * 2
                ]
            ),
            "experiment_plan": self._plan(),
            "series_config": [
                self._config(series) for series in ALL_SERIES[2:] + ALL_SERIES[::4]
            ],
            "run_log": [self._run(i) for i in range(700)],
            "model_registry": self._registry(),
            "model_store": [self._model(i) for i in range(200) if i % 9],
            "dataset_versions": [
                {
                    "commit_id": f"c{9 - n}",
                    "committed_at": self._time(3),
                    "dataset_md5": digest,
                    "size_bytes": n,
                }
                for n, digest in enumerate(
                    ["abcdef", "abcdef", "abcdef", "abcdef", "x", "unused"]
                )
            ],
        }

    def write(self, folder: Path) -> None:
        for name, rows in self.tables.items():
            write_table(folder, name, self.random.sample(rows, len(rows)))

    def _maybe(self, value, null_probability=0.03):
        return None if self.random.random() < null_probability else value

    def _number(self, typical_values):
        return self.random.choice(
            [None, NAN, INF, -INF] if self.random.random() < 0.1 else typical_values
        )

    def _keys(self, series=None):
        return {
            key: self._maybe(value, 0.01)
            for key, value in zip(SERIES_KEYS, series or self.random.choice(ALL_SERIES))
        }

    def _time(self, n_half_days=240):
        return datetime.datetime(2024, 10, 15) + datetime.timedelta(
            hours=12 * self.random.randrange(n_half_days)
        )

    def _repeated(self, rows):
        return rows + self.random.sample(rows, len(rows) // 12)

    def _daily(self, make_values):
        rows = []
        for i, series in enumerate(ALL_SERIES):
            start_date = day("2024-08-01") + datetime.timedelta(i * 4)
            n_days = [200, 150, 190, 1, 210][i % 5]
            gap_start = self.random.randrange(n_days)
            for offset in range(n_days if self.random.random() < 0.93 else 0):
                n_rows = (
                    0
                    if gap_start < offset < gap_start + 15
                    else self.random.choices([0, 1, 2, 3], [8, 85, 5, 2])[0]
                )
                date = start_date + datetime.timedelta(offset)
                rows += [
                    self._keys(series)
                    | {"forecast_dt": self._maybe(date)}
                    | make_values()
                    for _ in range(n_rows)
                ]
        return self._repeated(rows)

    def _promotion(self):
        return {
            "promotion_target_day": self._maybe(self.random.choice([0, 0, 0, 1, 2])),
            "promotion_day_type": self._maybe(self.random.choice([0, 0, 0, 1, 2, 3])),
            "discount_rate": self._number([0.0, 0.0, 0.1, 0.25]),
        }

    def _sales(self):
        units = self.random.choice([0, 0, 0, -1, 1, 2, 3, 5, 8, 400])
        return {
            "sellout": self._number([units + 0.5, units * 0.9]),
            "sellout_raw": self._number([float(units)]),
        }

    def _order_line(self):
        millis = (
            1_740_787_200_000
            + self.random.randrange(-12, 12) * 86_400_000
            - self.random.randrange(2)
        )
        edge_case_timestamps = [
            None,
            "",
            "-1",
            f"{millis}\n",
            f" {millis}",
            f"{millis}0",
            "١٢٣",
            "1.7e12",
            str(millis // 1000),
            "007",
        ]
        keys = self._keys()
        item = {
            "sku": keys.pop("sku"),
            "quantity": self._maybe(self.random.randrange(-1, 4)),
        }
        return keys | {
            "order_id": self.random.randrange(25),
            "line_no": self._maybe(self.random.randrange(2), 0.3),
            "created_at_ym": self.random.choice(
                ["202503"] * 8 + ["202502", "3", "", None]
            ),
            "order_created_at": (
                self.random.choice(edge_case_timestamps)
                if self.random.random() < 0.06
                else str(millis)
            ),
            "item": self._maybe(item),
        }

    def _correction(self, extract_id):
        dates = [
            "2024-11-05",
            " 2024-11-06 ",
            "2024-12-31",
            "2025-02-01",
            "1900-01-01",
        ] * 4
        dates += [
            None,
            "",
            "2025-02-30",
            "2024-1-05",
            "2024-11-05\n",
            "1899-12-31",
            "2024-11-05T00",
            "\t2024-11-05",
        ]
        numbers = [
            "3",
            " 4.5 ",
            "-1",
            "+.5",
            "7.",
            "1E2",
            "2e-400",
            None,
            "",
            " ",
            "na",
            "N/a",
            "NAN",
        ] * 3
        numbers += [
            "1,5",
            "12d",
            "1e999",
            "inf",
            ".",
            "e5",
            "1.2.3",
            "3\n",
            "\t3",
            "0x10",
            "１２",
            "-NaN",
            "1_0",
        ]
        return self._keys(self.random.choice(ALL_SERIES[:14])) | {
            "extract_id": extract_id,
            "received_at": self._time(4) + datetime.timedelta(60),
            "forecast_dt": self.random.choice(dates),
            "sellout": self.random.choice(numbers),
            "sellout_raw": self.random.choice(numbers),
        }

    def _plan(self):
        unusable_windows = [
            None,
            (None, None),
            (WINDOWS[0][0], None),
            WINDOWS[0][::-1],
            (day("2020-01-01"), day("2024-09-01")),
        ]
        entries = [
            ("o'hara", "web", True, None, [*WINDOWS, *unusable_windows, WINDOWS[0]]),
            ("o'hara", "web", False, ["tin", "gone"], WINDOWS[:1]),
            ("o'hara", "WEB", None, [*SKUS, None, "NA"], WINDOWS[1:]),
            ("#b", "web", True, [], WINDOWS),
            ("", "app", False, SKUS, WINDOWS[1:]),
            ("acme", "web", True, None, WINDOWS[1:]),
            (
                "acme",
                "web_x",
                True,
                None,
                [(day("2024-11-02"), day("2025-01-01")), WINDOWS[1]],
            ),
            ("acme", "closed", True, None, None),
            (None, "web", True, None, WINDOWS),
            ("acme", None, True, None, WINDOWS),
        ]
        return [
            dict(zip(TABLES["experiment_plan"].required, entry)) for entry in entries
        ]

    def _config(self, series):
        model_types = self.random.choices(
            [*MODEL_TYPES, *MODEL_TYPES, "_".join(series), "seasonal ", None], k=4
        )
        preprocessing_script = self.random.choice(
            ["pre_processing.py", "with_prices.py", "with_prices.py", "old.py", None]
        )
        return self._keys(series) | {
            "model_type": self._maybe(model_types, 0.1),
            "dat_preprocessing": preprocessing_script,
        }

    def _run(self, run_index):
        start, end = self.random.choice(WINDOWS)
        params = self._keys() | {
            "model_type": self.random.choice(
                [*MODEL_TYPES, "customed_linear_regression", None]
            ),
            "dataset_md5": self.random.choice(["abcdef", "x", "", "uncommitted", None]),
            "val_start": str(start),
            "val_end": self._maybe(str(end)),
            "train_start_dt": self.random.choice(["2024-08-01", "nan", "2024-08"]),
            "train_end_dt": self.random.choice(
                ["2024-11-05", "2024-11-19", " 2024-11-05"]
            ),
            "test_start_dt": self.random.choice(
                ["2024-11-01", "2024-11-20"] * 5 + ["2024-11-31", None]
            ),
            "test_end_dt": self.random.choice(["2024-11-30", "2025-01-31"]),
        }
        experiments = ["retrain-2025-02"] * 3 + [
            "retrain-2025-01",
            "retrain-",
            "retrain-é",
            "Retrain-1",
            "a/b=c",
            "",
        ]
        return {
            "run_id": f"r{run_index}",
            "experiment": self.random.choice(experiments),
            "status": self.random.choice(["FINISHED", "FINISHED", "FAILED", "RUNNING"]),
            "start_time": self._time(),
            "params": self._maybe(params),
            "metrics": self._maybe(
                {
                    "mape": self.random.choice(
                        [None, NAN, INF, *(n / 4 for n in range(20))]
                    )
                }
            ),
            "note": self._maybe("first line\nsecond line", 0.9),
        }

    def _registry(self):
        versions = self.random.sample(range(1, 500), 70)
        sampled_series = (
            self.random.choices(ALL_SERIES[3:], k=len(versions) - 2)
            + SERIES_WITH_NAME_COLLISION
        )
        return [
            self._keys(series)
            | {
                "model_name": "_".join(series) if version % 11 else "renamed",
                "model_version": version,
                "run_id": (
                    f"r{self.random.randrange(200)}" if version % 13 else "deleted"
                ),
                "created_at": self._time(),
            }
            for version, series in zip(versions, sampled_series)
        ]

    def _model(self, run_index):
        model_type = self.random.choice(
            [
                *MODEL_TYPES,
                *MODEL_TYPES,
                "random_forest",
                "customed_linear_regression",
                "other",
            ]
        )
        feature_cols = self.random.choices(
            FEATURE_COLS, k=self.random.choice([0, 1, 4, 9])
        )
        feature_cols += self.random.choice(
            [[]] * 12 + [["today_price"]] * 3 + [["sellout_raw"], [None]]
        )

        def sample_value():
            return (
                self.random.choice([None, NAN, INF])
                if self.random.random() < 0.02
                else self.random.uniform(-2, 2)
            )

        def make_tree():
            child_indices = self.random.choice(
                [(3, 4)] * 6 + [(0, 4), (3, 9), (-1, 4), (None, 4)]
            )
            feature_indices = [
                self.random.randrange(
                    -1 if run_index % 7 == 0 else 0, len(feature_cols) or 1
                )
                for _ in range(2)
            ]
            leaves = [
                self._maybe((None, None, None, None, sample_value())) for _ in range(3)
            ]
            nodes = [
                (feature_indices[0], 1.0, 1, 2, None),
                leaves[0],
                (feature_indices[1], sample_value(), *child_indices, 5.0),
                *leaves[1:],
            ]
            return self.random.choice([nodes] * 20 + [leaves[:1], [], None])

        periods = self.random.choice(
            [[], [7.0], [7.0, 365.25], [7.0, 3.5], [7.0, 3.5], [7.0, 0.0]]
        )
        coefficients = [sample_value() for _ in feature_cols][
            : -1 if run_index % 10 == 0 else None
        ]
        return {
            "run_id": f"r{run_index}",
            "model_type": model_type,
            "feature_cols": self._maybe(
                feature_cols if model_type != "seasonal" or run_index % 3 == 0 else []
            ),
            "intercept": sample_value(),
            "coefficients": self._maybe(coefficients),
            "hinges": self._maybe(
                [
                    (self._maybe(day("2024-11-10")), sample_value())
                    for _ in range(run_index % 3)
                ]
            ),
            "waves": self._maybe(
                [(period, sample_value(), sample_value()) for period in periods]
            ),
            "trees": self._maybe(
                [make_tree() for _ in range(self.random.choice([0, 1, 2, 2, 3, 3]))]
            ),
        }
