"""Column expressions shared by all jobs (money, KPIs, text, ids, time)."""
from admart.functions.kpis import kpi_columns, ratio
from admart.functions.money import guarded_micros, micros_to_units
from admart.functions.text import normalize_term
from admart.functions.time import ts_lit, to_datetime

__all__ = ["guarded_micros", "kpi_columns",
           "micros_to_units", "normalize_term", "ratio", "to_datetime",
           "ts_lit"]
