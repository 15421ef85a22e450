"""Operators for preparing training text: cleaning, deduplication, scoring, mixing, sharding and tokens.

Every operator takes a DataFrame of documents and returns a DataFrame. Documents have at least ``doc_id`` and
``text``; some operators also read ``source`` or ``lang``. Other columns are ignored, whatever their names.
A null text counts as an empty one unless an operator says otherwise.

:mod:`lakekit.llm.jobs` holds one job per operator that runs it over a stored ``documents`` table.
"""
