"""Generate a small synthetic market dataset with edge cases and malformed input.

Values are sampled from short lists, so ties, duplicate keys and exact boundary values are common. The malformed
response bodies and the error messages are invented for the tests.
"""

from __future__ import annotations

import json
import math
import random

from tests.builders import write_table_file
from timegrid import schemas
from timegrid.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    SECOND,
    SLOT,
    MICROSECOND,
    subtract_months,
)
from timegrid.plans.defaults import AS_OF

START = AS_OF - 12 * DAY
ITEMS = [0, 1, 2, 3, 4, 5, 6, 7, 2**40, 2**63 - 1]
COLLECTORS = [
    "realtime_collector",
    "Realtime_Collector",
    "backfill_collector",
    "edge 1",
    "edge 1 ",
    "ünï",
    "",
]
STATUSES = [
    *schemas.COLLECTOR_STATUSES,
    "error",
    "running",
    "completed",
    "Running",
    None,
]

MALFORMED_BODIES = [
    None,
    "",
    " ",
    "null",
    "7",
    "[]",
    "<html>Bad gateway</html>",
    '{"data":{"1":{"avgHighPrice":5,"high":5}',
    '{"data":{"1":{"avgHighPrice":5,"high":5}}} trailing',
    '{"data":{}},{"data":{}}',
    "{'data':{}}",
    '[{"data":{"1":{"avgHighPrice":5,"high":5}}}]',
    '{"data":null}',
    '{"data":[]}',
    '{"data":""}',
    '{"Data":{"1":{"avgHighPrice":5,"high":5}}}',
    '{"data":{"1":null}}',
    '{"data":{"1":[]}}',
    '{"data":{"01":{"avgHighPrice":5,"high":5}}}',
    '{"data":{"-1":{"avgHighPrice":5,"high":5}}}',
    '{"data":{" 1":{"avgHighPrice":5,"high":5}}}',
    '{"data":{"9223372036854775808":{"avgHighPrice":5,"high":5}}}',
    '{"data":{"1":{"avgHighPrice":"5","high":"5"}}}',
    '{"data":{"1":{"avgHighPrice":5.0,"high":5.0}}}',
    '{"data":{"1":{"avgHighPrice":5,"lowPriceVolume":true,"high":5,"lowTime":-1}}}',
    '{"data":{"1":{"avgHighPrice":9223372036854775808,"high":5,"highTime":253402300800}}}',
]
INVALID_TIMESTAMPS = [
    "soon",
    "",
    " 1706650200",
    "-5",
    -5,
    253402300800,
    True,
    [1],
    "2024-02-30T10:00:00Z",
    "2024-01-30",
]
METADATA = [
    None,
    "{}",
    "{ }",
    "[]",
    "not json",
    '{"mode":"a"} trailing',
    '{"mode":null,"zone":{"mode":"inner"}}',
    '{"mode":"caf\\u00e9 \\"x\\""}',
    '{"type":"backfill"}',
    '{"type":"Backfill","drop_after":"1 month"}',
    '{"type":"backfill","backfill_months":11,"drop_after":"1 year 2 MONTHS"}',
    '{"type":"backfill","backfill_months":"9","drop_after":"6months"}',
    '{"type":"backfill","backfill_months":5000,"drop_after":"007 \\t month"}',
    '{"type":"backfill","backfill_months":2.5,"drop_after":3}',
]
ERROR_MESSAGES = [
    None,
    "",
    "Database CONNECTION timeout",
    "rate  limit",
    "Too Many Requests",
    "id 14290",
    "rapid retries",
    "mysql",
    "DISK",
    "😀" * 99 + "ab",
    "😀" * 99 + "ac",
    "\uffff",
    "x" * 5000 + "json",
]


class EdgeCaseMarket:
    """Synthetic rows for all tables, generated deterministically from a seed."""

    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)
        self.oldest = START - 2 * DAY + (seed % 2) * 7 * SECOND
        self.tables = {
            schemas.PRICES.name: self._prices(),
            schemas.PRICE_FEED.name: self._delivered(900, "record_id", self._record),
            schemas.INTERVAL_PAYLOADS.name: self._delivered(
                300, "payload_id", self._interval_response
            ),
            schemas.LATEST_PAYLOADS.name: self._delivered(
                80, "payload_id", self._latest_response
            ),
            schemas.CATALOG_PAYLOADS.name: self._delivered(
                60, "payload_id", self._catalog_response
            ),
            schemas.COLLECTOR_EVENTS.name: self._delivered(
                900, "event_id", self._event
            ),
            schemas.ITEM_CATALOG.name: self._catalog(),
            schemas.LATEST_PRICES.name: [
                self._quote(item_id) for item_id in [*ITEMS[2:8], 98, 99]
            ],
            schemas.COLLECTOR_STATE.name: [
                self._state(name) for name in [*COLLECTORS[1:], *map(str, range(30))]
            ],
            schemas.BACKFILL_PROGRESS.name: [
                self._run(run_id) for run_id in range(20, 60)
            ],
            schemas.DATA_GAPS.name: [
                self._gap(gap_id) for gap_id in [*range(-2, 150), 2**63 - 1]
            ],
            schemas.COLLECTION_ERRORS.name: [
                self._error(error_id) for error_id in range(300)
            ],
        }
        self.tables[schemas.PRICE_FEED.name] += self._daily_records()

    def write(self, data_dir, without=()) -> str:
        """Write each table to ``data_dir`` as two files, skipping the tables in ``without``."""
        for spec in SPECS:
            if spec not in without:
                write_table_file(data_dir, spec, self.tables[spec.name][::2])
                write_table_file(data_dir, spec, self.tables[spec.name][1::2])
        return str(data_dir)

    def pick(self, *choices):
        return self.random.choice(choices)

    def _time(self):
        anchor = AS_OF - self.pick(0, 0, 1, 1, 2, 6, 24, 25, 48, 7 * 24, 12 * 24) * HOUR
        return (
            anchor
            + self.random.randint(-3, 3) * SLOT
            + self.pick(*[0 * MICROSECOND] * 8, MICROSECOND, -MICROSECOND, 150 * SECOND)
        )

    def _delay(self):
        return self.pick(-10, 0, 2, 2, 10, 15, 20, 30, 3000) * MINUTE + self.pick(
            0 * MICROSECOND, 0 * MICROSECOND, MICROSECOND, 30 * SECOND
        )

    def _values(self):
        prices = (None, 0, 1000, 1001, 5000, 4 * 10**12)
        volumes = (None, 0, 1, 8, 3 * 10**9)
        return dict(
            zip(
                schemas.PRICE_VALUE_COLUMNS,
                [self.pick(*choices) for choices in (prices, prices, volumes, volumes)],
            )
        )

    def _delivered(self, count, id_column, make_row):
        """Generate rows with out-of-order IDs and duplicate deliveries, including one heavily duplicated row."""
        rows = [
            {id_column: row_id, **make_row()}
            for row_id in self.random.sample(range(-5, 10 * count), count)
        ]
        rows += self.random.sample(rows, count // 10) + rows[:1] * (count // 3)
        self.random.shuffle(rows)
        return rows

    def _prices(self):
        rows = {(self._time(), self.pick(*ITEMS)): self._values() for _ in range(500)}
        rows[self.oldest, 1] = rows[self.oldest + DAY, 77] = self._values()
        for item_id, staleness in enumerate(
            [HOUR - MICROSECOND, HOUR, HOUR + MICROSECOND, DAY - MICROSECOND, DAY],
            start=78,
        ):
            rows[AS_OF - staleness, item_id] = self._values()
        for hour in range(70):
            rows[AS_OF + hour * HOUR, 1] = {
                **self._values(),
                "low_price_volume": self.random.randrange(4) * 10**10,
            }
        for slot in range(0, 900, 2):
            ts, wave = AS_OF - 3 * DAY - slot * SLOT, math.sin(slot // 12 * 2.0)
            high_prices = {
                2: 1000 + 300 * wave,
                3: 50_000 + 9000 * wave,
                4: 700 - 200 * wave,
                5: 10**13,
            }
            for item_id, high in high_prices.items():
                spike = self.pick(*[0] * 80, 1, 900) if item_id > 3 else 0
                rows[ts, item_id] = {
                    **self._values(),
                    "avg_high_price": round(high) + spike,
                }
        return [
            {"ts": ts, "item_id": item_id, **values, "inserted_at": ts + self._delay()}
            for (ts, item_id), values in rows.items()
        ]

    def _daily_records(self):
        """Generate records for the same window on five consecutive days: four arrive at the cutoff, one just after."""
        timestamps = [START + day * DAY + 3 * HOUR for day in range(5)]
        return [
            {
                **self._record(),
                "record_id": 10_000 + day,
                "ts": ts,
                "received_at": ts + 20 * MINUTE + day // 4 * MICROSECOND,
            }
            for day, ts in enumerate(timestamps)
        ]

    def _record(self):
        ts = self._time()
        return {
            "batch_id": self.random.randrange(200),
            "collector_name": self.pick(*COLLECTORS),
            "received_at": ts + self._delay(),
            "ts": self.pick(*[ts] * 12, None),
            "item_id": self.pick(*ITEMS, 1, 1, 1, 55, None),
            **self._values(),
        }

    def _request(self, fetched_at, body):
        body_json = json.dumps(
            body, indent=self.pick(None, 1), ensure_ascii=self.pick(True, False)
        )
        return {
            "collector_name": self.pick(*COLLECTORS),
            "fetched_at": fetched_at,
            "http_status": self.pick(*[200] * 20, None, 204, 404, 429, 500, 503),
            "response_ms": self.pick(None, 0, 40, 2**31 - 1),
            "body": self.pick(
                body_json, body_json, f" {body_json}\n", self.pick(*MALFORMED_BODIES)
            ),
        }

    def _entries(self, make_entry):
        return {
            str(item_id): {
                name: value
                for name, value in make_entry().items()
                if self.random.random() < 0.85
            }
            for item_id in self.random.sample([*ITEMS, 55, 100], self.pick(0, 1, 1, 4))
        }

    def _interval_response(self):
        mode = self.pick("live", "live", "backfill")
        requested_ts = self._time()
        if mode == "backfill":
            anchor = self.pick(
                self.oldest,
                self.oldest - 9 * DAY,
                subtract_months(AS_OF, 3),
                subtract_months(AS_OF, 6),
            )
            requested_ts = (
                anchor
                + (self.oldest - anchor) % SLOT
                + self.pick(-5, 0, 5, 10, 15, 16) * MINUTE
            )
        payload_ts = (
            requested_ts + self.pick(0, 0, 0, 0.5, 300, -300, 300.25, 86_400) * SECOND
        )
        timestamp_variants = [
            int(payload_ts.timestamp()),
            payload_ts.timestamp(),
            f"00{int(payload_ts.timestamp())}",
            payload_ts.isoformat(),
            payload_ts.isoformat(" ").replace("+00:00", "Z"),
            (payload_ts + 330 * MINUTE).isoformat().replace("+00:00", "+05:30"),
            (payload_ts - 23 * HOUR).isoformat().replace("+00:00", "-23:00"),
            payload_ts.replace(tzinfo=None).isoformat(),
            self.pick(None, 0, 0.0),
            self.pick(*INVALID_TIMESTAMPS),
        ]
        fields = ("avgHighPrice", "avgLowPrice", "highPriceVolume", "lowPriceVolume")
        entries = self._entries(
            lambda: {
                **dict(zip(fields, self._values().values())),
                "AVGHIGHPRICE": "other",
            }
        )
        body = {
            self.pick(*["timestamp"] * 9, "Timestamp"): self.pick(*timestamp_variants),
            "data": entries,
            "refused": "other",
        }
        request = self._request(
            requested_ts + self._delay() if mode == "live" else self._time(), body
        )
        return {
            **request,
            "mode": mode,
            "requested_ts": self.pick(*[requested_ts] * 9, None),
        }

    def _latest_response(self):
        def make_entry():
            timestamps = (None, 0, 1, int(self._time().timestamp()))
            prices = {"high": self.pick(None, 0, 7), "low": self.pick(None, 6)}
            return {
                **prices,
                "highTime": self.pick(*timestamps),
                "lowTime": self.pick(*timestamps),
            }

        return self._request(
            self._time() + self._delay(),
            {"data": self._entries(make_entry), "timestamp": "soon"},
        )

    def _catalog_response(self):
        def make_entry():
            fields = {
                "name": self.pick("Widget", "Widget ", 'Ünï "q"', "", None),
                "examine": self.pick("Plain.", None),
                "members": self.pick(True, False, None),
                "tradeable": self.pick(True, False, None),
                "limit": self.random.randrange(1000),
                "weight": self.pick(1, -0.245, 2.5, 1e2, None),
                "release_date": self.pick("2020-02-29", None),
                "description": 5,
            }
            invalid_fields = [
                {"cost": "5"},
                {"cost": 2**31},
                {"name": 5},
                {"noted": 1},
                {"weight": 1e7},
            ]
            sampled_fields = {
                name: value
                for name, value in fields.items()
                if self.random.random() < 0.85
            }
            return sampled_fields | self.pick(
                *[{}] * 120,
                *invalid_fields,
                {"release_date": "2021-02-29"},
                {"release_date": "2021-2-3"},
            )

        item_ids = [
            self.pick(*ITEMS, 55, *[self.random.randrange(100, 140)] * 20)
            for _ in range(self.pick(0, 2, 3))
        ]
        object_body = {str(item_id): make_entry() for item_id in item_ids}
        array_body = [
            {"id": item_id, **make_entry()} for item_id in [*item_ids, *item_ids, None]
        ] + [make_entry()]
        request = self._request(self._time(), self.pick(object_body, array_body))
        return {**request, "endpoint": self.pick("mapping", "items", "5m")}

    def _event(self):
        run_kinds = ["run_start", "run_progress", "run_complete"]
        kinds = [
            "save",
            *["update"] * 3,
            *["error"] * 6,
            "success",
            *run_kinds,
            "Error",
        ]
        return {
            "collector_name": self.pick(
                *COLLECTORS, *["edge 1"] * 8, *map(str, range(15, 35))
            ),
            "occurred_at": self._time(),
            "kind": self.pick(*kinds),
            "position_ts": self.pick(self._time(), self._time(), None),
            "status": self.pick(*STATUSES),
            "metadata": self.pick(None, "{}", *METADATA[:6]),
            "message": self.pick(*ERROR_MESSAGES[:6]),
            "run_id": self.pick(None, *range(40)),
            "target_ts": self.pick(START, START - DAY, None),
            "intervals_processed": self.pick(None, 0, 1, 201),
            "items_processed": self.pick(None, *[0, 5, 2**31 - 1] * 3),
            "api_calls": self.pick(None, *[1, 10] * 4),
        }

    def _catalog(self):
        inactive_item_flags = {78: True, 79: True, 80: None, 81: False, 99: True}
        items = [self._item(item_id) for item_id in [*ITEMS[:4], *ITEMS[6:]]]
        return items + [
            {**self._item(item_id), "tradeable": flag}
            for item_id, flag in inactive_item_flags.items()
        ]

    def _item(self, item_id):
        details = {
            "name": self.pick("Widget", "Gadget "),
            "tradeable": self.pick(True, True, False, None),
        }
        return {
            "item_id": item_id,
            **details,
            "created_at": START,
            "updated_at": self._time(),
        }

    def _quote(self, item_id):
        return {
            "item_id": item_id,
            "ts": self._time(),
            **self._values(),
            "updated_at": self._time() + 5 * DAY,
        }

    def _state(self, name):
        return {
            "collector_name": name,
            "last_processed_timestamp": self.pick(
                self._time(), self._time(), AS_OF + 69 * HOUR, AS_OF + 9 * DAY, None
            ),
            "status": self.pick(*STATUSES[:-1]),
            "metadata": self.pick(*METADATA),
            "started_at": self.pick(START, None),
            "updated_at": self._time(),
            "last_error_message": self.pick("old", None),
            "last_error_at": self.pick(START, None),
            "consecutive_errors": self.pick(None, 0, 4, 5, 9),
        }

    def _run(self, run_id):
        return {
            "run_id": run_id,
            "collector_name": self.pick(*COLLECTORS, *map(str, range(8))),
            "target_timestamp": self.pick(START, START, AS_OF, AS_OF - 200 * DAY),
            "position_ts": self.pick(self._time(), self._time(), START, None),
            "direction": self.pick("backward", "forward", "Backward"),
            "status": self.pick(*schemas.RUN_STATUSES, "running", "running "),
            "total_intervals_to_process": self.pick(None, -1, 0, 3, 20_000),
            "intervals_processed": self.pick(None, 1, 201, 2**31 - 1),
            "started_at": self.pick(None, START, START, self._time()),
            "completed_at": self.pick(None, None, AS_OF),
            "updated_at": self._time(),
            "items_processed": self.pick(None, 3, 2**31 - 1),
            "api_calls_made": self.pick(None, 0, 3),
        }

    def _gap(self, gap_id):
        start = self._time()
        return {
            "gap_id": gap_id,
            "item_id": self.pick(*ITEMS, 1, 1, 55, None, None),
            "gap_start": start,
            "gap_end": start
            + self.pick(-150, 0, 149, 150, 300, 300, 900, 3600, 90_000) * SECOND,
            "detected_at": self._time(),
            "status": self.pick(*schemas.GAP_STATUSES, "open", "Open"),
            "fill_attempts": self.pick(None, 0, 2),
        }

    def _error(self, error_id):
        return {
            "error_id": error_id,
            "collector_name": self.pick(None, *COLLECTORS[:3]),
            "error_timestamp": self.pick(*[self._time()] * 9, None),
            "error_message": self.pick(*ERROR_MESSAGES),
            "error_category": self.pick(None, None, None, "", "api", "API", "NETWORK"),
            "retry_count": self.pick(None, 2, 3),
            "resolved_timestamp": self.pick(None, None, START),
        }


SPECS = [
    *schemas.INPUT_TABLES,
    schemas.PRICES,
    schemas.ITEM_CATALOG,
    schemas.LATEST_PRICES,
    schemas.COLLECTOR_STATE,
    schemas.BACKFILL_PROGRESS,
    schemas.DATA_GAPS,
    schemas.COLLECTION_ERRORS,
]
