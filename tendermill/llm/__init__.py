"""Operators that prepare a text corpus for training language models.

Document operators take a DataFrame with ``doc_id`` and ``text``; any other columns may be present. Null text is treated
as an empty string, and empty input produces empty output. Added columns overwrite existing columns of the same name.
"""

from tendermill.sources.documents import register_pickle_by_value

register_pickle_by_value(__name__)
