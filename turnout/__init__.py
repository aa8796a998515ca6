"""Turnout links the interest tags in activity logs to public events and their attendees.

``functions``  column expressions
``common``     storage, commits, validation, and skew-safe joins and ranking
``sources``    readers for text files, tables, JSON pages and a paginated API
``operators``  reusable DataFrame transformations
``models``     prediction, topic and recommendation models
``streaming``  Structured Streaming jobs
``plans``      end-to-end jobs over a directory of input tables
"""

__version__ = "0.1.0"
