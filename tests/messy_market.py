"""Generate a small, fully synthetic market dataset with frequent data quality issues of every kind.

The data is skewed: one pair and one portfolio account for about half of all rows. It includes tied
timestamps, duplicate and late-arriving rows, IDs reused with different values, and frequent nulls
in nullable columns.
"""

import json
import math
import random
from pathlib import Path

from tests.rows import START, at, format_iso_timestamp, write
from tickloom.sources.schemas import INPUT_TABLES

PAIRS = ("QZORV-USD", "QGQHK-USD", "Ünï-USD")
HISTORY_RANGE_S = (20 * 3600, 31 * 3600)
LIVE_RANGE_S = (47 * 3600 + 1200, 48 * 3600 + 1800)


class _MarketDataGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def maybe(self, value, *alternatives, share: float = 0.06):
        """Return ``value``, replacing it with null or one of ``alternatives`` with probability ``share``."""
        return (
            self.random.choice([None, *alternatives])
            if self.random.random() < share
            else value
        )

    def pair(self) -> str:
        return self.random.choices(PAIRS, (5, 3, 1))[0]

    def odd_pair(self, pair: str) -> str | None:
        return self.maybe(pair, "", pair.lower(), "QZORV-EUR")

    def price(self, pair: str, offset_s: float) -> float:
        oscillation = math.sin(offset_s / 900 + PAIRS.index(pair)) + math.sin(
            offset_s / 2300
        )
        return round(100 + oscillation + self.random.gauss(0, 0.15), 3)

    def moments(
        self, range_s: tuple[int, int], count: int, resolution_s: float
    ) -> list[float]:
        """Generate mostly ascending, quantized time offsets with a gap mid-range and some late events."""
        midpoint = sum(range_s) / 2
        offsets = sorted(
            self.random.uniform(*range_s) // resolution_s * resolution_s
            for _ in range(count)
        )
        return [
            t - self.random.choice([0] * 12 + [5, 65, 900])
            for t in offsets
            if not midpoint < t < midpoint + 400
        ]

    def log(self, rows: list[dict]) -> list[dict]:
        """Duplicate some rows to simulate redelivery, assign unevenly spaced arrival numbers, and shuffle."""
        for row in self.random.sample(rows, len(rows) // 12):
            rows.insert(self.random.randrange(rows.index(row), len(rows) + 1), row)
        numbered_rows = [row | {"arrival": i**3 - 500} for i, row in enumerate(rows)]
        return self.random.sample(numbered_rows, len(numbered_rows))

    def ticks(self, range_s: tuple[int, int], count: int) -> list[dict]:
        ticks = []
        for offset_s in self.moments(range_s, count, 2.5):
            pair = self.pair()
            price = self.price(pair, offset_s)
            amounts = {
                "price": price,
                "best_bid": price - 0.25,
                "best_ask": price + 0.25,
                "volume_24h": price * 7,
            }
            ticks.append(
                {
                    name: self.maybe(value, 0.0, -1.0, 300.0)
                    for name, value in amounts.items()
                }
                | {
                    "pair": self.odd_pair(pair),
                    "second": offset_s,
                    "sequence": self.maybe(int(offset_s // 5), -1),
                }
            )
        return ticks

    def wire_ticks(self) -> list[dict]:
        return self.log(
            [
                tick
                | {
                    name: self.maybe(str(tick[name]), "NaN", "1,5", " 1e2 ")
                    for name in list(tick)[:4]
                }
                | {
                    "time": self.maybe(
                        format_iso_timestamp(tick["second"]), "", "2024-02-30T00:00:00Z"
                    )
                }
                for tick in self.ticks(LIVE_RANGE_S, 1500)
            ]
        )

    def ticker_messages(self) -> list[dict]:
        payloads = []
        for tick in self.wire_ticks()[:200]:
            text = json.dumps(
                {
                    "type": self.maybe("ticker", "Ticker", "heartbeat"),
                    "product_id": tick["pair"],
                    **tick,
                }
            )
            payloads.append(
                self.maybe(text, text[:-9], f"[{text}]", text + text, "null", share=0.2)
                or ""
            )
        return self.log([{"payload": payload} for payload in payloads])

    def archived_ticks(self) -> list[dict]:
        ticks = [
            tick
            | {
                "event_time": self.maybe(at(tick["second"])),
                "dt": self.maybe(format_iso_timestamp(tick["second"])[:10], ""),
            }
            for tick in self.ticks(HISTORY_RANGE_S, 5000)
        ]
        return ticks + ticks[:300] + [ticks[2000]] * 2000

    def candles(self) -> list[dict]:
        candles = [
            {
                name: self.maybe(self.price(pair, offset_s), 0.0)
                for name in ("open", "high", "low", "close")
            }
            | {
                "pair": self.odd_pair(pair),
                "window_start": at(offset_s),
                "window_end": at(offset_s + 60),
            }
            | {"tick_count": self.random.randint(1, 3)}
            for pair_index, pair in enumerate(PAIRS)
            for offset_s in range(
                HISTORY_RANGE_S[0] + pair_index**2 * 7200, HISTORY_RANGE_S[1], 60
            )
            for _ in range(self.random.choice([0, 1, 1, 1, 1, 1, 2]))
        ]
        return self.log(
            [*candles, candles[0] | {"window_start": at(0), "window_end": at(60)}]
        )

    def candle_pages(self) -> list[dict]:
        pages = []
        for _ in range(14):
            pair, latest_s = self.pair(), self.random.randrange(*HISTORY_RANGE_S, 60)
            entries = [
                [
                    int(START.timestamp()) + offset_s,
                    *(
                        self.maybe(self.price(pair, offset_s), share=0.02)
                        for _ in range(5)
                    ),
                ]
                for offset_s in [*range(latest_s, latest_s - 9000, -60), latest_s]
            ]
            body = json.dumps(
                [entry[: self.random.choice([3, 5] + [6] * 20)] for entry in entries]
            )
            pages.append(
                {
                    "pair": pair,
                    "body": self.maybe(body, body[:-1], "[]", '{"error": 1}', share=0.3)
                    or "",
                }
            )
        return self.log(pages)

    def signal_feed(self) -> list[dict]:
        values_by_column = {
            "similarity": (0.0, 0.05, 0.1, 0.15, 0.2, 0.3, 0.4, 0.85, 1.0),
            "avg_outcome": (-0.2, 0.0, 0.1, 0.3, 0.5, 0.9),
            "avg_max_outcome": (0.0, 0.3, 0.45, 0.6, 0.75, 2.0),
        }
        return self.log(
            [
                {
                    name: self.maybe(self.random.choice(values))
                    for name, values in values_by_column.items()
                }
                | {
                    "pair": (pair := self.pair()),
                    "ts": at(offset_s),
                    "price": self.maybe(self.price(pair, offset_s), 0.0),
                }
                for offset_s in self.moments(HISTORY_RANGE_S, 1200, 20)
            ]
        )

    def narratives(self) -> list[dict]:
        sentiment_texts = (
            "Sentiment: Bullish",
            "Sentiment: \nBullish!",
            "Sentiment: Bearish",
            "Sentiment: Neutral",
        )
        texts = (
            *sentiment_texts,
            "sentiment: bullish",
            "Sentiment: [Bearish] Sentiment:Bullish",
            "",
        )
        offsets = self.moments(HISTORY_RANGE_S, 300, 60)
        return self.log(
            [
                {
                    "pair": self.pair(),
                    "ts": at(t),
                    "narrative": self.random.choice(texts),
                }
                for t in offsets
            ]
        )

    def gate_status(self) -> list[dict]:
        return [
            {
                "ts": at(offset_s),
                "trading_enabled": self.random.random() > 0.1,
                "circuit_broken": offset_s % 7 == 0,
            }
            | {"price_lag_s": self.maybe(1.0, 60.0, 61.0, share=0.3)}
            | {"signal_lag_s": self.maybe(1.0, 180.0, 181.0, share=0.3)}
            for offset_s in self.random.sample(
                range(HISTORY_RANGE_S[0] + 3600, LIVE_RANGE_S[1], 30), 200
            )
        ]

    def orders(self, id_column: str, id_range: range) -> list[dict]:
        orders = []
        for offset_s in self.moments((0, 4 * 86400), 500, 600):
            pair = self.pair()
            side = self.random.choice(["BUY", "SELL"])
            price = self.price(pair, offset_s)
            orders.append(
                {
                    id_column: f"order-{self.random.choice(id_range)}",
                    "portfolio_id": max(self.random.randint(-5, 9), 1),
                }
                | {
                    "pair": pair,
                    "side": side,
                    "price": price,
                    "quantity": self.random.uniform(30, 70) / price,
                }
                | {
                    "signal_similarity": 0.3,
                    "signal_sentiment": "Bullish",
                    "second": offset_s,
                }
            )
        return orders

    def damaged(self, order: dict, *amount_columns: str) -> dict:
        overrides = {
            "pair": self.odd_pair(order["pair"]),
            "side": self.maybe(order["side"], "buy", "HOLD"),
        }
        return (
            order
            | overrides
            | {
                name: self.maybe(order[name], 0.0)
                for name in ("price", "quantity", *amount_columns)
            }
        )

    def order_requests(self) -> list[dict]:
        return self.log(
            [
                self.damaged(order)
                | {
                    "order_id": self.maybe(order["order_id"]),
                    "time": self.maybe(format_iso_timestamp(order["second"]), "n/a"),
                }
                for order in self.orders("order_id", range(1400, 3000))
            ]
        )

    def trade_journal(self) -> list[dict]:
        trades = []
        for order in self.orders("trade_id", range(1500)):
            notional = order["price"] * order["quantity"]
            costs = {
                "fill_price": order["price"] + 0.05,
                "fee": notional / 1000,
                "total_cost": notional * 1.002,
            }
            trades.append(
                self.damaged(order | costs, *costs)
                | {"event_time": self.maybe(at(order["second"]))}
            )
        return self.log(trades)

    def trade_log(self) -> list[dict]:
        blocked_outcome = {"order_id": None, "status": "BLOCKED", "reason": "drawdown"}
        outcomes = (
            {},
            {},
            {},
            blocked_outcome,
            blocked_outcome | {"reason": None},
            {"status": "blocked"},
        )
        orders = self.orders("order_id", range(1500))
        return self.log(
            [
                order | {"ts": at(order["second"])} | self.random.choice(outcomes)
                for order in orders
            ]
        )

    def saved_states(self) -> list[dict]:
        def generate_positions() -> list[dict]:
            pairs = self.random.sample(
                [*PAIRS, "UNKNOWN-USD"], self.random.randint(0, 3)
            )
            return [
                {
                    "pair": pair,
                    "quantity": 0.5,
                    "entry_price": self.random.uniform(98, 102),
                }
                for pair in pairs
            ]

        return [
            {
                "portfolio_id": portfolio_id,
                "saved_at": self.maybe(
                    at(HISTORY_RANGE_S[1] - portfolio_id * 100), share=0.2
                ),
            }
            | {
                "cash_balance": self.random.uniform(800, 1100),
                "positions": self.maybe(generate_positions(), share=0.2),
            }
            | {
                "trading_enabled": self.maybe(True, False, share=0.4),
                "circuit_broken": self.maybe(False, True),
            }
            for portfolio_id in (1, 2, 3, 4, 5, 6, 20, 21)
        ]

    def watchlists(self) -> list[tuple]:
        return [
            (portfolio_id, self.odd_pair(self.pair()))
            for portfolio_id in (1, 1, 2, 3, 4, 7, 20, 30)
            for _ in range(4)
        ]


def write_messy_market(output_dir: Path, seed: int = 1) -> None:
    generator = _MarketDataGenerator(seed)
    for table_name, schema in INPUT_TABLES.items():
        write(
            output_dir / f"{table_name}.parquet",
            schema,
            getattr(generator, table_name)(),
        )
