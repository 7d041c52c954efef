"""Structured Streaming jobs that keep warehouse tables up to date.

No watermark is set, because corrections must be applied however late they arrive. Results depend only
on the input rows, not on their order or batch boundaries, and jobs resume after a restart without
losing or duplicating rows.
"""
