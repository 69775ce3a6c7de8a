"""Materialized views that are updated incrementally from new silver transactions."""

from lastro.streaming.views.balances import Balances
from lastro.streaming.views.refunds import RefundPairs
from lastro.streaming.views.sessions import CardSessions
from lastro.streaming.views.volumes import DailySummary, DeclineWindows

DAILY_SUMMARY = DailySummary()
DECLINE_WINDOWS = DeclineWindows()
BALANCES = Balances()
SESSIONS = CardSessions()
REFUND_PAIRS = RefundPairs()

ALL_VIEWS = (DAILY_SUMMARY, DECLINE_WINDOWS, BALANCES, SESSIONS, REFUND_PAIRS)
