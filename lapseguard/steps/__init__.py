"""Individual job steps, each runnable in isolation on full tables.

Use them to find out why a row produced no notice, or how a load would transform it, without
running the whole job.
"""
