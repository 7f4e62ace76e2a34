"""DataFrame -> DataFrame building blocks of the recommendation jobs.

Transactions use the generic columns ``user_key, item_key, ts, amount`` and
an optional line number ``seq`` that orders lines sharing a time.
"""
