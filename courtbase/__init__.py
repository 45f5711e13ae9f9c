"""Basketball analytics on Spark.

Raw box-score responses, live shot and play feeds, schedules, roster spells and
announced squads become a season-partitioned warehouse; season statistics,
fantasy scores, draft boards, coach rotations, transfers and data-quality checks
are DataFrame functions over it. Every job covers all seasons and clubs at once.
"""

from courtbase.warehouse import Warehouse

__all__ = ["Warehouse"]
