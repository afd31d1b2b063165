"""Small versions of all input tables, covering edge cases that commonly break analytics code.

All data is synthetic, including the deliberately malformed CSV text.
"""

from __future__ import annotations

import hashlib
from datetime import date, timedelta
from pathlib import Path
from random import Random

from liftledger.sources.schemas import DAILY_SCHEMAS
from tests.builders import utc_timestamp, report_row, write_rows

DAYS = [date(2025, 4, 28) + timedelta(offset) for offset in range(18)]
PLACEHOLDER_USER_ID = "0" * 32
USERS = [hashlib.md5(str(i).encode()).hexdigest() for i in range(45)] + ["", "7", "é"]
TEXTS = [None, "", "a", "A", "a ", "é", "é", "￮", "😀", 'x,"y"']
HEADERS = {
    dataset: ",".join(list(schema)[1:]) for dataset, schema in DAILY_SCHEMAS.items()
}
MEMBER_HEADER = "user_pseudo_id,experiment_number,experiment_group"
TOTALS_HEADER = "total_ad_revenue,total_iap_revenue,total_revenue"
PLANNED_SPLITS = {
    9: {1: 20.0, 2: 70.0, 3: 5.0, 10: 0.0},
    10: {0: None},
    11: {0: 1.0, 1: 1.0},
    77: {0: 1.0},
}

CSV_FOLDER = {
    "acquisitions/2024-01-01.csv": [
        HEADERS["acquisitions"],
        'ann,7.0,0.0,"Say ""hi"", now",paid, Norland ,m1,os1',
        "bob,7,1,,,,,",
        "bob,7,1,,,,,",
        ',7,1,"",,,,',
        '"cy","8","0",' + '"' + "long, " * 4000 + '",,,,',
        "dee,7,,,,,,",
        "eve,7,1.5,,,,,",
        "eve,7,9223372036854775808,,,,,",
        "fay,9223372036854775807,-1,,,,,",
        'gus,7,0,stray"quote,,,,',
        'gus,7,0,"never closed,,,,',
        "hal,7,0",
        "hal,7,0,,,,,,",
        "hal, 7,0,,,,,",
        "",
        HEADERS["acquisitions"],
    ],
    "acquisitions/2024-01-02.csv": [
        HEADERS["acquisitions"],
        '"i,""da",7,0,,,,,',
        "ann,7,1,,,,,",
    ],
    "acquisitions/2024-01-03.csv": ["jo,7,0,,,,,", "kim,7,1,,,,,"],
    "acquisitions/2024-01-05.csv": [
        HEADERS["acquisitions"],
        "lou,7,,,,,,",
        "max,8,0,,,,,",
    ],
    "acquisitions/2024-02-30.csv": [HEADERS["acquisitions"], "ned,7,0,,,,,"],
    "ad/2024-01-01.csv": [
        HEADERS["ad"],
        "ann,0.5,2,1.5,1,1,1",
        "ann,3.1e-05,1,,,,",
        ",9,1,,,,",
    ],
    "ad/2024-01-02.csv": [
        HEADERS["ad"],
        "bob,,3,,,,",
        "ann,#ERR,1,,,,",
        '"i,""da",2,1.0,,,,',
    ],
    "ad/2024-01-03.csv": [
        HEADERS["ad"],
        'bob,"0.25",1,"",,,',
        "bob,1e,1,,,,",
        "bob,.5,1,,,,",
    ],
    "ad/2024-01-04.csv": [HEADERS["ad"], "ann,100,1,,,,"],
    "iap/2024-01-01.csv": [HEADERS["iap"]],
    "iap/2024-01-02.csv": [
        '"user_pseudo_id",total_usd_revenue',
        "ann,4.99",
        "bob,-1.99",
        "cy,NaN",
    ],
    "iap/2024-01-03.csv": [],
    "iap/2024-01-04 [copy] 50%+.csv": [HEADERS["iap"], "ann,1"],
    "notes.txt": ["fetch the fourth again"],
    "reports/7/2024-01-01_D0.csv": [
        f"{MEMBER_HEADER},{TOTALS_HEADER},note,IAPRev_D0,AdRev_D0",
        'ann,7.0,0.0,0.500031,0,0.500031,"a, b",0,0.500031',
        "bob,7.0,1.0,9,,9,,,",
        ",7.0,1.0,0,2,2,,2,0",
        "bob,7.0,,0,0,0,,0,0",
        "bob,7.0,1.0,0,0,0,,x,0",
        'bob,7.0,1.0,0,0,0,,0,"1,5"',
        "bob,007,-9223372036854775808,0,0,0,,0,0",
    ],
    "reports/7/2023-12-31_D0.csv": [
        "experiment_group,user_pseudo_id,AdRev_D0,IAPRev_D0,AdRev_D1,IAPRev_D1",
        "1,ann,1,0,7,0",
    ],
    "reports/7/2024-01-03.csv": [MEMBER_HEADER],
    "reports/7/2024-01-04.csv": [MEMBER_HEADER, "ann,7,0"],
    "reports/7/2024-01-04_D1.csv": [
        f"{MEMBER_HEADER},AdRev_D1,total_ad_revenue",
        "zed,7,1,3,3",
    ],
    "reports/7/2024-01-09.csv": [MEMBER_HEADER, "ann,7,0"],
    "reports/7/2024-01-10.csv": ["user_pseudo_id,experiment_number", "ann,7"],
    "reports/7/2024-01-11.csv": [f"{MEMBER_HEADER},experiment_group", "ann,7,0,0"],
    "reports/8/2024-01-01_old.csv": ["anything"],
    "reports/8/2024-01-02.csv": [MEMBER_HEADER, "cy,8,0"],
}


def _random_events(
    rng: Random, count: int, days: list[date], **choices: list
) -> list[dict]:
    """Generate events in arrival order: a third from one user; some late, early or duplicated."""
    rows = []
    for _ in range(count):
        day = rng.choice(days)
        row = {
            "event_date": None if rng.random() < 0.03 else day,
            "user_pseudo_id": rng.choice(
                [*USERS, None, None, *[PLACEHOLDER_USER_ID] * 25]
            ),
            "received_at": utc_timestamp(
                day, rng.choice([0, 5, 5, 20, 20, 30, 31, 95.99, 96, 600, -200])
            ),
            **{column: rng.choice(values) for column, values in choices.items()},
        }
        delivery_delays = rng.choice([[0]] * 8 + [[0, 0], [0, 2], [0, 30]])
        rows += [
            row | {"received_at": row["received_at"] + timedelta(delay)}
            for delay in delivery_delays
        ]
    return sorted(rows, key=lambda row: row["received_at"])


def _user_events(rng: Random) -> list[dict]:
    common_choices = {
        "new_event_name": ["new_user"] * 3
        + ["New_User", "new_user ", "level_end", None],
        **dict.fromkeys(
            ["name", "mobile_model_name", "operating_system_version"], TEXTS
        ),
        "medium": [None, "", "paid"],
        "country": [None, "é", "z", "Z"],
    }

    def make_enrollment_events(count, days, experiments, arms):
        assignment = {"experiment_number": experiments, "experiment_group": arms}
        return _random_events(rng, count, days, **common_choices, **assignment)

    late_install = {
        "new_event_name": "new_user",
        "user_pseudo_id": "late",
        "event_date": DAYS[16],
    }
    rows = [
        *make_enrollment_events(900, DAYS[:7], [9, 9, 9, None], [1, 1, 2, 10, None]),
        *make_enrollment_events(200, DAYS[3:], [10, 10, None], [0, 0, 1, None]),
        *make_enrollment_events(15, DAYS[9:12], [11], [4]),
        *make_enrollment_events(10, DAYS[-1:], [12], [None]),
        make_enrollment_events(1, DAYS[16:17], [9], [None])[0] | late_install,
    ]
    return sorted(rows, key=lambda row: row["received_at"])


def _report_rows(rng: Random) -> list[dict]:
    def sample_mixed_revenue():
        return rng.choice(
            [0.0, 0.0, None, 0.01, -1.5, rng.lognormvariate(0, 2), rng.random()]
        )

    # Per experiment and arm: the row count for each day and the revenue sampler.
    arm_specs = {
        1: {
            0: ({1: 40, 2: 45, 9: 40}, sample_mixed_revenue),
            1: ({1: 3, 9: 45}, sample_mixed_revenue),
            5: ({4: 9}, sample_mixed_revenue),
        },
        2: {
            3: ({3: 4, 4: 2}, rng.random),
            4: ({1: 1, 4: 30}, rng.random),
            6: ({2: 1}, rng.random),
        },
        3: {0: ({1: 3, 2: 7}, lambda: 0.1), 1: ({1: 6, 2: 5}, lambda: 0.7)},
        4: {
            0: ({1: 5}, lambda: 0.0),
            1: ({1: 5}, lambda: 0.0),
            2: ({1: 9}, sample_mixed_revenue),
        },
        10: {2: ({1: 6}, sample_mixed_revenue)},
    }
    rows = [
        report_row(arm, user, sampler(), iap, experiment=experiment, on=day)
        for experiment, arms in arm_specs.items()
        for arm, (sizes, sampler) in arms.items()
        for day, size in sizes.items()
        for user in rng.sample(USERS, size)
        for iap in [
            (
                rng.choice([0.0, 0.0, None, 0.99, 4.99])
                if sampler is sample_mixed_revenue
                else 0.0
            )
        ]
    ]
    return rows + [
        report_row(arm, "w", None, None, on=12, last_day=-1) for arm in (0, 1)
    ]


def make_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    rng = Random(seed)
    small_numbers = [None, 0, 1, 2, 3]
    lines = [
        (file_id, line)
        for file_id, file_lines in enumerate(CSV_FOLDER.values())
        for line in file_lines[1:]
    ]
    return {
        "user_events": _user_events(rng),
        "ad_events": _random_events(
            rng,
            700,
            DAYS[:5] + DAYS[6:],
            new_event_name=["ad_impression"] * 3 + ["Ad_Impression", "ad_click", None],
            ad_revenue=[None, None, 0.0, 0.000031, 0.0137, 0.4],
            time_in_game=[None, 1.5, 900.0],
            **dict.fromkeys(
                ["session_number", "max_world", "max_level"], small_numbers
            ),
        ),
        "currency_events": _random_events(
            rng,
            700,
            DAYS[1:],
            product_id=[None, "gems", "Gems"],
            event_timestamp=[None, -60_000_001, -1, 0, 59_999_999, 60_000_000, 2**62],
            price_usd=[None, None, 0.0, 0.99, 0.99, -4.5],
        ),
        "loaded_days": [
            {"dataset": dataset, "event_date": day, "loaded_at": utc_timestamp(day, 30)}
            for dataset, missing_idx in {
                "acquisitions": 2,
                "ad": 12,
                "iap": 4,
                "other": 0,
            }.items()
            for day in DAYS[:missing_idx] + DAYS[missing_idx + 1 : -1]
        ],
        "experiment_titles": [
            {"experiment_number": n, "title": "Same"} for n in (2, 10, 77)
        ],
        "planned_splits": [
            {"experiment_number": experiment, "experiment_group": arm, "share": share}
            for experiment, shares in PLANNED_SPLITS.items()
            for arm, share in shares.items()
        ],
        "report_rows": _report_rows(rng),
        "csv_files": [
            {
                "file_id": file_id,
                "path": path,
                "header": file_lines[0] if file_lines else None,
            }
            for file_id, (path, file_lines) in enumerate(CSV_FOLDER.items())
        ],
        "csv_lines": [
            {"line_id": line_id, "file_id": file_id, "line": line}
            for line_id, (file_id, line) in enumerate(lines)
        ],
    }


def write_edge_case_tables(folder: Path, seed: int = 0) -> None:
    for name, rows in make_edge_case_tables(seed).items():
        write_rows(folder / f"{name}.parquet", name, rows)


def write_csv_folder(root: Path, files: dict[str, list[str]] = CSV_FOLDER) -> None:
    for path, lines in files.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_text("".join(f"{line}\n" for line in lines))
