"""Structured Streaming jobs: key polling, continuous change detection with
per-docid state, and authorization of arriving questions.

Every job has a ``run_*`` form that takes an output folder holding both the
sink and the query checkpoint, so a restarted job resumes where it stopped,
and a query form that runs the stream to the end of the available data in a
fresh folder under the session's checkpoint folder and returns the result.
"""
