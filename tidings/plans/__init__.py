"""Named jobs over a folder of tables. Each takes ``(spark, root)`` and returns one DataFrame.

``root`` holds one Parquet table per input (``post_messages``, ``text_messages``, ``timeline_posts``,
``tracked_hashtags``, ``target_accounts``, ``word_lists``, ``valence_lexicon``, ``polarity_lexicon``,
``sentiment_modifiers``, ``stop_words``). Jobs with a ``.sql`` file beside them have a DuckDB
statement of the same result over views named like the tables; the tests compare the two.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    """The DuckDB statement stored beside the job ``name``."""
    return (_HERE / "sql" / f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in (_HERE / "sql").glob("*.sql"))
