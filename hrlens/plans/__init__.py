"""Runnable jobs: one function per query, publishing all reports, the dashboard refresh."""
