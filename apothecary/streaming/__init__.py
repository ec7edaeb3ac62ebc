"""Structured Streaming jobs over invoice and invoice-line files as they arrive.

Every job records its progress in a checkpoint folder and writes each
micro-batch to a folder named after the batch id in overwrite mode, so a
batch that is replayed after a failure or restart replaces its own output
instead of adding to it: stopping and restarting never loses or repeats rows.
"""
