"""Template mining for free-text log messages.

Words containing a digit are always variables. Any other word is a variable if enough lines differ
only in that word. To avoid pairwise comparison, each word of each distinct line gets a hash of the
line with that word masked, and the lines are counted per hash.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_distinct,
    array_join,
    array_remove,
    bit_xor,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    equal_null,
    explode,
    flatten,
    get,
    isnull,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    unhex,
    when,
    xxhash64,
)

from tidemark.functions.measures import is_error
from tidemark.operators.joins import lookup_join
from tidemark.operators.selection import filter_not_null, with_event_time
from tidemark.scratch import checkpoint_to_scratch

WILDCARD = "<*>"

_LETTER = r"[\p{L}\p{M}_]"
_WORD_CHARACTER = r"[\p{L}\p{M}\p{N}_]"
_WORD_WITH_DIGIT = (
    rf"(?<!{_WORD_CHARACTER}){_LETTER}*+\p{{N}}{_WORD_CHARACTER}*+(?:\.[0-9]++)*+"
)
_TOKEN = rf"(?s)<\*>|{_LETTER}++|."


def mine_templates(logs: DataFrame, min_variants: int = 3) -> DataFrame:
    """Extract message templates and count messages per template and per variable word.

    Returns one row per ``template`` and ``variable_word``, including numbers. ``word_logs`` counts
    the template's messages containing that word. A template without variables has one row with a
    null word. The other columns are template-level aggregates; ``wordings`` counts the template's
    distinct messages after masking numbers.

    Case and whitespace are normalized, and all lines of a message are used. Consecutive lines with
    the same template, such as stack trace frames, appear once in the message's template.
    """
    counts = _message_counts(logs)
    lines = (
        counts.filter(isnull("word"))
        .select(
            "message_id",
            "usage",
            posexplode(split("text", "\n")).alias("number", "line"),
        )
        .withColumn("line", trim("line"))
    )
    line_templates = _line_templates(lines.select("line").distinct(), min_variants)

    sorted_parts = sort_array(collect_list(struct("number", "template")))["template"]
    parts = col("parts")
    masked_words = array_distinct(flatten(collect_list("blanked")))
    deduplicated = F.filter(parts, lambda part, i: ~equal_null(part, get(parts, i - 1)))
    message_variants = checkpoint_to_scratch(
        lookup_join(
            lines.withColumn("line", _hash_text("line")),
            line_templates,
            ["line"],
            "inner",
        )
        .groupBy("message_id", "usage")
        .agg(array_remove(sorted_parts, "").alias("parts"), masked_words.alias("words"))
        .select(
            "message_id",
            array_join(deduplicated, "\n").alias("template"),
            "words",
            "usage.*",
        )
        .withColumn("template_id", _hash_text("template"))
    )
    templates = message_variants.groupBy("template_id", "template").agg(
        F.sum("total_logs").alias("total_logs"),
        F.sum("error_count").alias("error_count"),
        count("*").alias("wordings"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        bool_or(col("has_numbers") | (size("words") > 0)).alias("varies"),
    )
    words = lookup_join(
        _word_counts(counts, message_variants), templates, ["template_id"], "inner"
    )
    result = templates.filter("NOT varies").unionByName(words, allowMissingColumns=True)
    return result.drop("template_id", "varies")


def _hash_text(text: str | Column) -> Column:
    return unhex(sha2(text, 256))


def _message_counts(logs: DataFrame) -> DataFrame:
    """Count messages per number-masked ``text`` and per masked ``word`` within each text."""
    message, word = lower("message"), col("word")
    text = regexp_replace(
        regexp_replace(message, _WORD_WITH_DIGIT, WILDCARD), r"[\h\r]+", " "
    )
    numbers = array_distinct(regexp_extract_all(message, lit(_WORD_WITH_DIGIT), 0))
    usage_stats = struct(
        count("*").alias("total_logs"),
        count_if(is_error()).alias("error_count"),
        F.min("event_time").alias("first_seen"),
        F.max("event_time").alias("last_seen"),
        bool_or("has_numbers").alias("has_numbers"),
    )
    return checkpoint_to_scratch(
        with_event_time(filter_not_null(logs, "message"))
        .withColumns({"text": text, "numbers": numbers})
        .withColumns(
            {"message_id": _hash_text("text"), "has_numbers": size("numbers") > 0}
        )
        .withColumn("word", explode(array_append("numbers", lit(None).cast("string"))))
        .groupBy("message_id", word, when(word.isNull(), col("text")).alias("text"))
        .agg(usage_stats.alias("usage"))
    )


def _word_counts(counts: DataFrame, message_variants: DataFrame) -> DataFrame:
    """Count messages per template and variable word."""
    numeric_words = lookup_join(
        filter_not_null(counts, "word").select(
            "message_id", "word", "usage.total_logs"
        ),
        message_variants.select("message_id", "template_id"),
        ["message_id"],
        "inner",
    )
    other_words = message_variants.select(
        "template_id", explode("words").alias("word"), "total_logs"
    )
    return (
        other_words.unionByName(numeric_words.drop("message_id"))
        .groupBy("template_id", col("word").alias("variable_word"))
        .agg(F.sum("total_logs").alias("word_logs"))
    )


def _line_templates(lines: DataFrame, min_variants: int) -> DataFrame:
    """Map the hash of each distinct ``line`` to its ``template`` and masked words (``blanked``).

    Lines are tokenized once. Masking is iterative because masking one word can reveal that another
    is also a variable. Each iteration masks at least one word, so the loop terminates.
    """
    tokens = col("tokens")
    words_to_mask = col("blanks")
    masked_tokens = transform(
        tokens,
        lambda token: when(array_contains(words_to_mask, token), WILDCARD).otherwise(
            token
        ),
    )
    state = checkpoint_to_scratch(
        lines.select(
            _hash_text("line").alias("line"),
            regexp_extract_all("line", lit(_TOKEN), 0).alias("tokens"),
            array().cast("array<string>").alias("blanked"),
        )
    )
    while (
        changes := checkpoint_to_scratch(_find_words_to_mask(state, min_variants))
    ).count():
        masked_words = concat("blanked", coalesce(words_to_mask, array()))
        next_state = state.join(changes, "line", "left").select(
            "line", masked_tokens, masked_words
        )
        state = checkpoint_to_scratch(next_state.toDF(*state.columns))
    return state.select("line", array_join(tokens, "").alias("template"), "blanked")


def _find_words_to_mask(lines: DataFrame, min_variants: int) -> DataFrame:
    """Return the words to mask (``blanks``) for each ``line`` that has any."""
    token_hashes = transform("tokens", lambda token, i: xxhash64(i, token))
    line_hash = aggregate(
        token_hashes, lit(0).cast("bigint"), lambda acc, x: acc.bitwiseXOR(x)
    )
    word_count = size(
        array_distinct(F.filter("tokens", lambda token: token.rlike(_LETTER)))
    )
    # XOR replaces a word's contribution to the hash with the wildcard's without rehashing the line.
    hash_delta = xxhash64("at", "word").bitwiseXOR(xxhash64("at", lit(WILDCARD)))
    hashed = lines.withColumns({"line_hash": line_hash, "words": word_count})
    candidates = (
        hashed.filter("words > 1")
        .select("line", "line_hash", "words", posexplode("tokens").alias("at", "word"))
        .filter(col("word").rlike(_LETTER))
        .groupBy("line", "line_hash", "words", "word")
        .agg(col("line_hash").bitwiseXOR(bit_xor(hash_delta)).alias("blanked_hash"))
    )
    # An existing template meets the threshold on its own, so matching lines need no more support.
    support = when(col("line_hash") == col("blanked_hash"), min_variants).otherwise(1)
    accepted_hashes = checkpoint_to_scratch(
        candidates.select("blanked_hash", "line_hash")
        .union(hashed.select("line_hash", "line_hash"))
        .distinct()
        .groupBy("blanked_hash")
        .agg(F.sum(support).alias("variants"), F.min(support).alias("least"))
        .filter((col("variants") >= min_variants) & (col("least") == 1))
        .select("blanked_hash")
    )
    return (
        candidates.join(accepted_hashes, "blanked_hash", "left_semi")
        .groupBy("line", "words")
        .agg(collect_set("word").alias("blanks"))
        # Leave at least one word unmasked, or all one-word messages would share a template.
        .filter(size("blanks") < col("words"))
        .drop("words")
    )
