"""A small data folder full of awkward rows. Everything here is made up for the tests.

A third of each table lies on one date and entity, and values come from a short list, so that ties,
conflicts, zeros of both signs, NaN and infinities are all common.
"""

import random
from datetime import UTC, date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from panelcast.schema import CSV_HEADER, FAMILY_SCORES, RETURN, SCORES, SIGNAL, TARGET

NAN, INF = float("nan"), float("inf")
DATES = [
    date(year, 12, 27) + timedelta(days)
    for year in (2006, 2008, 2010, 2012, 2013, 2016)
    for days in range(8)
]
BAD_DATES = [
    None,
    "",
    "2011-02-30",
    "0000-00-00",
    " 2011-01-03",
    "2011-01-03\n",
    "20110103",
    "2011-1-3",
]
ENTITIES = ["A1", "a1", " A1", "", "007", "7", 'x,"y"', "NA", "é€", "null", None]
HOT_DATE, HOT_ENTITY = date(2012, 12, 28), "HOT"
EDGE_CASE_FIELDS = [
    *(
        "",
        "NA",
        "N/A",
        "NaN",
        "nan",
        "null",
        "NULL",
        " NA",
        '"NA"',
        '""',
        " ",
        "inf",
        "1e999",
        "1d",
    ),
    *(
        " 3 ",
        "+.5",
        "5.",
        "2.5E-3",
        '"0,25"',
        '"0.25"',
        "#DIV/0!",
        "1.2%",
        "−1",
        "٣",
        "\t1",
        ".",
        "1\r",
    ),
]
NOW = datetime(2018, 1, 1, tzinfo=UTC)


def write_edge_case_tables(output_dir, reference_dir, seed=0):
    """Write every table to ``output_dir``, using the schemas and config tables from ``reference_dir``."""
    rng = random.Random(seed)
    updates = [_random_panel_row(rng, i) | {"received_at": NOW} for i in range(150)]
    forecasts = [_forecast(rng, i) for i in range(900)]
    sectors = {
        "A1": "tech",
        "a1": "Tech",
        "": None,
        "007": "unknown",
        HOT_ENTITY: "tech",
        "7": "",
    }
    tables = {
        "panel_raw": [_random_panel_row(rng, 3 * i - 50) for i in range(1500)],
        "panel_updates": updates + updates[:20] + [updates[0]] * 60,
        "panel_unlabeled": [
            _random_panel_row(rng, i) | {"feed_note": "x" * i} for i in range(150)
        ],
        "panel_lines": _random_line_rows(rng),
        "daily_returns": [_random_daily_return(rng, i) for i in range(1200)],
        "forecasts": forecasts + forecasts[:40] + [forecasts[0]] * 200,
        "entities": [
            {"entity_id": entity_id, "sector": sector}
            for entity_id, sector in sectors.items()
        ],
    }
    for table_name, rows in tables.items():
        rng.shuffle(rows)
        schema = pq.read_schema(f"{reference_dir}/{table_name}.parquet")
        pq.write_table(
            pa.Table.from_pylist(rows, schema), f"{output_dir}/{table_name}.parquet"
        )
    for table_name in ("feature_sets", "run_configs"):
        pq.write_table(
            pq.read_table(f"{reference_dir}/{table_name}.parquet"),
            f"{output_dir}/{table_name}.parquet",
        )


def _random_key(rng):
    if rng.random() < 1 / 3:
        return {"trade_date": HOT_DATE, "entity_id": HOT_ENTITY}
    return {
        "trade_date": rng.choice([*DATES, None]),
        "entity_id": rng.choice([*ENTITIES, HOT_ENTITY]),
    }


def _random_value(rng, missing_rate=0.2):
    if rng.random() < missing_rate:
        return rng.choice([None] * 6 + [NAN, INF, -INF])
    if rng.random() < 0.3:
        return rng.choice([0.0, -0.0, 0.015625, -0.015625] * 6 + [-1.0, -2.5])
    return rng.gauss(0, 0.02)


def _random_panel_row(rng, row_id):
    key = _random_key(rng)
    trade_date = key["trade_date"]
    date_str = (
        trade_date.isoformat()
        if trade_date and rng.random() > 0.03
        else rng.choice(BAD_DATES)
    )
    family = rng.choice(["global", "group_a", "group_e", "group_e", None])
    values = {
        column: _random_value(rng, 0.4)
        for column in (RETURN, TARGET, *FAMILY_SCORES.get(family, ()))
    }
    degenerate_scores = {SCORES[-1]: _random_value(rng, 0.99), SCORES[-2]: 0.1}
    return {
        "row_id": row_id,
        **key,
        "trade_date": date_str,
        **values,
        **(degenerate_scores if family else {}),
    }


def _random_daily_return(rng, row_id):
    values = {column: _random_value(rng) for column in (RETURN, TARGET, SIGNAL)}
    return {"row_id": row_id, **_random_key(rng), **values, "received_at": NOW}


def _forecast(rng, forecast_id):
    outputs_by_model = {
        "fine": (
            _random_value(rng),
            rng.choice([rng.random(), rng.random(), NAN, 1.5]),
        ),
        "Fine": (_random_value(rng), rng.choice([0.4, 0.5, 0.6, None])),
        "constant": (0.125, 0.5),
        "": (None, INF),
    }
    model_name = rng.choice([*outputs_by_model, "fine"])
    outputs = dict(zip(("prediction", "prob_up"), outputs_by_model[model_name]))
    return {
        "forecast_id": forecast_id,
        "model_name": model_name,
        **_random_key(rng),
        **outputs,
        "issued_at": NOW,
    }


def _random_csv_line(rng):
    if rng.random() < 0.05:
        return rng.choice(["", "   ", "\t", ",", ",".join(['"a,b"'] * 5000)])
    key = _random_key(rng)
    entity = rng.choice(
        ['"B,2"', " A1", "NA", "007", '"say ""hi"""', HOT_ENTITY, HOT_ENTITY]
    )
    numeric_fields = [
        (
            rng.choice(EDGE_CASE_FIELDS)
            if rng.random() < 0.3
            else f"{rng.gauss(0, 0.02):.4f}"
        )
        for _ in range(rng.choice([38, 38, 38, 37, 39, 0]))
    ]
    return ",".join([str(key["trade_date"]), entity, *numeric_fields])


def _random_line_rows(rng):
    header = ",".join(CSV_HEADER)
    lines_by_file = {
        "big.csv": dict(
            enumerate([header, *(_random_csv_line(rng) for _ in range(300))], start=1)
        ),
        "with gaps/a=b%.csv": {
            line_no: _random_csv_line(rng) for line_no in (2, 3, 9, 50_001, 50_004)
        },
        "001": {1: header},
        "": {1: "date,id", 2: "2011-01-03,7,3,-4", 3: "2011-01-04,8,+5,1e1"},
    }
    return [
        {"file_name": file_name, "line_no": line_no, "line_text": line_text}
        for file_name, lines in lines_by_file.items()
        for line_no, line_text in lines.items()
    ]
