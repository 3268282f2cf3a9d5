"""Structured Streaming counterparts of the batch stages.

Records can arrive weeks late and must still be processed, so no stream sets a watermark. Results are independent of
arrival order and micro-batch size, and every stream resumes from its checkpoint without losing or duplicating input.
"""
