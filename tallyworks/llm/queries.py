"""Run each corpus operator with its production settings on a directory of tables.

The tables are ``documents`` (``doc_id``, ``text``, ``source``), ``labels`` (``doc_id``, ``toxic``),
``benchmark`` (``item_id``, ``text``) and ``pages`` (``page_id``, ``url``, ``html``). Queries that
can be expressed in SQL are followed by their DuckDB equivalent.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.llm import token_files, warc
from tallyworks.llm.decontamination import find_benchmark_matches, flag_contaminated
from tallyworks.llm.exact_dedup import find_exact_duplicates
from tallyworks.llm.methods.encoding import Encoder
from tallyworks.llm.mixing import MixConfig, Source, plan_mix
from tallyworks.llm.near_dedup import find_near_duplicates
from tallyworks.llm.substring_dedup import remove_duplicate_substrings
from tallyworks.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity_model
from tallyworks.llm.url_filter import ALLOW, BLOCK, classify_urls, create_rules_df
from tallyworks.sources.scratch import create_scratch_folder
from tallyworks.sources.tables import Tables, open_table

URL_RULES = (
    (BLOCK, "net", "/"),
    (ALLOW, "example.net", "/en/"),
    (BLOCK, "example.com", "/de/"),
    (ALLOW, "org", "/fr/"),
)
SOURCE_WEIGHTS = (3, 1, 2)
TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 1

_WORDS_SQL = r"regexp_extract_all({text}, '[^\x20\x09-\x0D]+')"
_LOWER_SQL = (
    "translate({text}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)
_TEXT_SQL = "coalesce(text, '')"


def archived_pages(
    spark: SparkSession, tables: Tables, path: str | os.PathLike | None = None
) -> DataFrame:
    """Write the pages as WARC files to ``path`` or a scratch folder; return the capture index."""
    path = path or (create_scratch_folder(spark) / "archives").path
    warc.write_archives(open_table(spark, tables, "pages"), path)
    return warc.build_capture_index(warc.read_archives(spark, path))


ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
        sha1(coalesce(html, '')) AS payload_digest, max(page_id) OVER (PARTITION BY html) AS last_id
    FROM pages
)
SELECT page_id, payload_bytes, payload_digest,
    if(payload_bytes >= 1000 AND page_id < last_id, 'revisit', 'response') AS record_type,
    if(record_type = 'revisit', last_id, NULL) AS refers_to
FROM payloads
"""


def url_verdicts(spark: SparkSession, tables: Tables) -> DataFrame:
    """Classify each page's URL using ``URL_RULES``. Pages that match no rule are allowed."""
    return classify_urls(
        open_table(spark, tables, "pages"), create_rules_df(spark, URL_RULES)
    )


URL_VERDICTS_SQL = f"""
WITH rules(verdict, host, path) AS (VALUES {", ".join(map(str, URL_RULES))}),
addresses AS (
    SELECT page_id,
        {_LOWER_SQL.format(text="regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)")} AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, a.host, a.path, r.host || r.path AS rule, coalesce(r.verdict, 'allow') AS verdict
FROM addresses a
LEFT JOIN rules r ON ends_with('.' || a.host, '.' || r.host) AND starts_with(a.path, r.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""


def exact_copies(spark: SparkSession, tables: Tables) -> DataFrame:
    """Map each document to the lowest ``doc_id`` with the same whitespace-normalized text."""
    return find_exact_duplicates(open_table(spark, tables, "documents"))


EXACT_COPIES_SQL = rf"""
WITH normal AS (
    SELECT doc_id, regexp_replace({_TEXT_SQL}, '[\x20\x09-\x0D]+', ' ', 'g') AS text FROM documents
)
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
    doc_id = keep_id AS kept, sha256(text) AS text_sha256
FROM normal
WINDOW same AS (PARTITION BY text)
"""


def near_copies(spark: SparkSession, tables: Tables) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and Jaccard similarity >= 0.75."""
    return find_near_duplicates(open_table(spark, tables, "documents"))


NEAR_COPIES_SQL = f"""
WITH RECURSIVE split AS (
    SELECT doc_id, {_WORDS_SQL.format(text=_LOWER_SQL.format(text=_TEXT_SQL))} AS words
    FROM documents
),
placed AS (
    SELECT doc_id, len(words) AS size, unnest(words) AS word, unnest(range(len(words))) AS place
    FROM split
),
shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING
    ) AS shingle
    FROM placed
    QUALIFY place <= greatest(size - 5, 0)
),
sets AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM split LEFT JOIN shingles USING (doc_id)
    GROUP BY doc_id
),
entries AS (FROM shingles JOIN sets USING (doc_id)),
links AS (
    SELECT a.doc_id, b.doc_id AS other
    FROM entries a JOIN entries b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.n_shingles, b.n_shingles
    HAVING 100 * count(*) >= 75 * (a.n_shingles + b.n_shingles - count(*))
),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM sets
    UNION
    SELECT r.doc_id, l.other FROM reached r JOIN links l ON r.other = l.doc_id
)
SELECT doc_id, n_shingles, min(other) AS component_id, doc_id = component_id AS kept
FROM sets JOIN reached USING (doc_id)
GROUP BY doc_id, n_shingles
"""


def removed_repeats(spark: SparkSession, tables: Tables) -> DataFrame:
    """Remove 13-grams seen in earlier documents; return word counts and the cleaned text's hash."""
    cleaned = remove_duplicate_substrings(
        open_table(spark, tables, "documents").select("doc_id", "text")
    )
    digest = F.sha2("text", 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_words", "n_removed", digest)


REMOVED_REPEATS_SQL = f"""
WITH split AS (SELECT doc_id, {_WORDS_SQL.format(text=_TEXT_SQL)} AS words FROM documents),
placed AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM split),
runs AS (
    SELECT *, list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING
    ) AS run
    FROM placed
),
judged AS (
    SELECT *, len(run) = 13 AND doc_id > min(doc_id) OVER (PARTITION BY run) AS repeated FROM runs
),
kept AS (
    FROM judged
    QUALIFY NOT bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING)
),
rest AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM kept GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, n_words - coalesce(n_kept, 0) AS n_removed,
    sha256({_TEXT_SQL}) AS kept_sha256
FROM split LEFT JOIN rest USING (doc_id)
"""


def toxicity_scores(spark: SparkSession, tables: Tables) -> DataFrame:
    """Score every document for toxicity. ``held_out`` flags the 25% reserved for evaluation."""
    documents = open_table(spark, tables, "documents")
    scored = score_toxicity(documents, toxicity_model(spark, tables))
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def toxicity_model(spark: SparkSession, tables: Tables) -> ToxicityModel:
    """Train a toxicity model on the labelled documents, excluding the holdout set."""
    labels = open_table(spark, tables, "labels").filter(~_is_held_out())
    return train_toxicity_model(open_table(spark, tables, "documents"), labels)


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def benchmark_contamination(spark: SparkSession, tables: Tables) -> DataFrame:
    """Flag documents whose matching spans of four or more words cover half of a benchmark item."""
    documents = open_table(spark, tables, "documents")
    matches = find_benchmark_matches(documents, open_table(spark, tables, "benchmark"))
    return flag_contaminated(documents, matches)


def source_mix(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the number of words that ``TRAINING_MIX`` samples from each document."""
    return plan_mix(open_table(spark, tables, "documents"), TRAINING_MIX)


def _cycle_source_weights(sources: Sequence[Source]) -> dict[Source, int]:
    return dict(zip(sources, cycle(SOURCE_WEIGHTS)))


TRAINING_MIX = MixConfig(_cycle_source_weights, scale=1.5, max_epochs=2)


def stored_token_ids(
    spark: SparkSession,
    tables: Tables,
    path: str | os.PathLike | None = None,
    tokenizer_dir: str | os.PathLike | None = None,
) -> DataFrame:
    """Write the documents' token ids to ``path`` or a scratch folder; return per-document metadata.

    ``tokenizer_dir`` must contain ``TOKENIZER_FILE`` and defaults to ``$TOKENIZER_DIR``.
    """
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(
            f"give tokenizer_dir or set TOKENIZER_DIR, to find {TOKENIZER_FILE}"
        )
    tokenizer_path = os.path.join(tokenizer_dir, TOKENIZER_FILE)
    encoder = Encoder.from_file(tokenizer_path, EOS_TOKEN_ID, by_word=True)
    path = path or (create_scratch_folder(spark) / "tokens").path
    token_files.write_token_files(open_table(spark, tables, "documents"), path, encoder)
    return token_files.read_token_files(spark, path, with_ids=False)
