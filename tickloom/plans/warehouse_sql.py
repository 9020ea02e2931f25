"""Expected table row counts after a warehouse rebuild, in DuckDB SQL."""

from tickloom.plans.candles_sql import STAGE_BACKFILL
from tickloom.plans.ledger_sql import EXECUTED_TRADES, STREAM_CLEARING
from tickloom.plans.patterns_sql import patterns

REBUILD_WAREHOUSE = f"""
SELECT 'backfill_candles' AS table_name, count(*) AS row_count FROM ({STAGE_BACKFILL})
UNION ALL SELECT 'patterns', count(*) FROM ({patterns(f"SELECT * FROM ({STAGE_BACKFILL}) WHERE close > 0")})
UNION ALL SELECT 'hot_ticks', count(*) FROM wire_ticks
UNION ALL SELECT 'tick_archive', count(*) FROM wire_ticks
UNION ALL SELECT 'trades', count(*) FROM ({EXECUTED_TRADES})
UNION ALL SELECT 'balances', count(*) FROM ({STREAM_CLEARING})"""
