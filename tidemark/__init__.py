"""tidemark: a Spark warehouse for sales and distribution data that changes over time.

Reusable DataFrame operators (type-2 dimensions, point-in-time joins,
temporal bridges, a 4-4-5 fiscal calendar, month-to-date sums, rule-based
scoring) and the warehouse models built from them.
"""

__version__ = "0.1.0"
