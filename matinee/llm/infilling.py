"""Fill-in-the-middle (FIM) examples, following Bavarian et al., "Efficient Training of Language Models to Fill in the Middle".

Each text is split at two token boundaries and the middle span is moved to the end, so that a model learns to
generate it from the prefix and suffix. Split points are sampled as token ranks, which :mod:`matinee.llm.rank_index`
converts to offsets. All sampling derives from a hash of the seed and document id, so task retries are deterministic.
"""

from itertools import permutations, product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    conv,
    exists,
    left,
    lit,
    sha2,
    sort_array,
    split_part,
    substr,
    substring_index,
    transform,
    when,
)

from matinee.llm.rank_index import index_tokens, n_tokens, offset_at_rank

PLAIN_FORMAT = "plain"
# Segment order for each FIM format. Every segment is preceded by its sentinel.
FIM_FORMATS = {
    "psm": ("prefix", "suffix", "middle"),
    "spm": ("suffix", "prefix", "middle"),
}


class FimConfig(NamedTuple):
    """FIM settings: ``percent`` of texts are transformed, and ``spm_percent`` of those use suffix-first (SPM) order.

    ``prefix``, ``suffix`` and ``middle`` are the sentinel tokens for the corresponding segments.
    """

    seed: int = 42
    percent: int = 50
    spm_percent: int = 80
    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def sentinels(self) -> dict[str, str]:
        """Return each segment's sentinel. Overlaps are rejected, as they could form a spurious sentinel at a boundary."""
        tokens = {segment: getattr(self, segment) for segment in FIM_FORMATS["psm"]}
        suffixes = [
            token[start:] for token in tokens.values() for start in range(1, len(token))
        ]
        has_overlap = any(
            token.startswith(suffix)
            for token, suffix in product(tokens.values(), suffixes)
        )
        if has_overlap or any(
            token in other for token, other in permutations(tokens.values(), 2)
        ):
            raise ValueError(
                "No sentinel may be empty, hold another, or end as one begins."
            )
        return tokens


def fill_in_middle(docs_df: DataFrame, config: FimConfig = FimConfig()) -> DataFrame:
    """Index the tokens of ``docs_df`` (``doc_id``, ``text``) and apply :func:`build_fim_examples`, without a shuffle.

    Null text is treated as empty. Duplicate rows are preserved and split identically. Texts are never
    truncated, extra columns are ignored, and empty input produces empty output.
    """
    return build_fim_examples(index_tokens(docs_df), config)


def build_fim_examples(
    indexed_df: DataFrame, config: FimConfig = FimConfig()
) -> DataFrame:
    """Build FIM examples from texts with a ``token_index``. A stored index can be reused with a new seed each epoch.

    Returns ``doc_id``, ``n_tokens``, ``form``, ``prefix_chars`` and ``middle_chars`` (in code points, null if plain)
    and the transformed ``text``. Split points are sampled uniformly from token boundaries; if they coincide, the
    middle is empty. A text stays plain if it is empty, contains a sentinel or has a null id.
    """
    sentinels = config.sentinels()
    digest = sha2(concat(lit(f"{config.seed}:"), col("doc_id").cast("string")), 256)
    rand_a, rand_b, rand_fim, rand_spm = (
        conv(digest.substr(8 * i + 1, 8), 16, 10).cast("long") for i in range(4)
    )
    text = coalesce("text", lit(""))
    token_count = n_tokens(col("token_index"))

    has_sentinel = exists(
        lit(list(sentinels.values())), lambda sentinel: text.contains(sentinel)
    )
    use_fim = (rand_fim % 100 < config.percent) & (token_count > 0) & ~has_sentinel
    format_col = when(
        use_fim, when(rand_spm % 100 < config.spm_percent, "spm").otherwise("psm")
    ).otherwise(PLAIN_FORMAT)
    ranks = sort_array(array(rand_a % (token_count + 1), rand_b % (token_count + 1)))
    ranks_df = indexed_df.select(
        "doc_id",
        "token_index",
        text.alias("text"),
        token_count.alias("n_tokens"),
        format_col.alias("form"),
        ranks.alias("ranks"),
    )
    offsets = transform("ranks", lambda rank: offset_at_rank(col("token_index"), rank))
    splits_df = ranks_df.withColumn("cuts", when(col("form") != PLAIN_FORMAT, offsets))

    start, end = col("cuts")[0], col("cuts")[1]
    segments = {
        "prefix": left("text", start),
        "middle": substr("text", start + 1, end - start),
        "suffix": substr("text", end + 1),
    }
    formatted_texts = (
        when(
            col("form") == name,
            concat(
                *(
                    concat(lit(sentinels[segment]), segments[segment])
                    for segment in order
                )
            ),
        )
        for name, order in FIM_FORMATS.items()
    )
    lengths = start.alias("prefix_chars"), (end - start).alias("middle_chars")
    return splits_df.select(
        "doc_id",
        "n_tokens",
        "form",
        *lengths,
        coalesce(*formatted_texts, "text").alias("text"),
    )


def reconstruct_text(
    example: Column, format_col: Column, config: FimConfig = FimConfig()
) -> Column:
    """Reconstruct the original text from only a FIM example and its format."""
    sentinels = config.sentinels()

    def reassemble(order: tuple[str, ...]) -> Column:
        segments = {
            segment: split_part(example, lit(sentinels[segment]), lit(2))
            for segment in order
        }
        for segment, next_segment in zip(order, order[1:]):
            segments[segment] = substring_index(
                segments[segment], sentinels[next_segment], 1
            )
        return concat(segments["prefix"], segments["middle"], segments["suffix"])

    return coalesce(
        *(
            when(format_col == name, reassemble(order))
            for name, order in FIM_FORMATS.items()
        ),
        example,
    )
