"""Read-only reports and audits over punches, the ledger and leave.

Windows partitioned by employee always run on rows pre-aggregated by day, week or month, so the
date range bounds the partition size. Windows over raw rows use `scaling.ordered`.
"""
