"""Runnable jobs over a folder of tables, each a function of (spark, folder, ...)."""
