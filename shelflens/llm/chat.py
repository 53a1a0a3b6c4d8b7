"""Convert conversations into training examples using only built-in Spark functions.

Each assistant turn becomes one example: all preceding turns are the context, and the loss mask covers only the
reply text. A turn is formatted as ``### role: text</turn>`` plus a newline. Delimiters and backslashes in roles
and texts are backslash-escaped, so content cannot be mistaken for a turn and formatting is reversible.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelflens import settings
from shelflens.functions import as_column

ASSISTANT = "assistant"
TURN_START, ROLE_END, TURN_END = "### ", ": ", "</turn>\n"
BYTES_PER_TASK = 8 * 1024 * 1024

_EXAMPLES_PER_CHUNK = 64
# Characters to escape with a backslash. Roles also need the role delimiter escaped.
_TEXT_ESCAPE_PATTERN = r"\\|#(?<=###)|/(?<=</)(?=turn>)"
_ROLE_ESCAPE_PATTERN = _TEXT_ESCAPE_PATTERN + "| (?<=: )"


def _escape(name: str, pattern: str) -> Column:
    return F.regexp_replace(F.coalesce(name, F.lit("")), pattern, r"\\$0")


def _unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def _build_transcripts(turns: DataFrame, keep_unanswered: bool) -> DataFrame:
    """Collect each conversation's formatted turns, their roles, and the indices of the turns that end an example."""
    formatted = F.concat(
        F.lit(TURN_START),
        _escape("role", _ROLE_ESCAPE_PATTERN),
        F.lit(ROLE_END),
        _escape("text", _TEXT_ESCAPE_PATTERN),
        F.lit(TURN_END),
    )
    turn_struct = F.struct(
        F.isnull("turn").alias("unnumbered"), "turn", "role", formatted.alias("written")
    )
    conversations = turns.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(turn_struct)).alias("turns")
    )
    roles = F.col("turns.role")
    last_index = F.size("turns") - 1
    end_indices = F.filter(
        F.sequence(F.lit(0), last_index),
        lambda i: (roles[i] == ASSISTANT) | ((i == last_index) & keep_unanswered),
    )
    return conversations.select(
        "conv_id", "turns.written", roles.alias("roles"), end_indices.alias("ends")
    )


def _rebalance_long_conversations(
    transcripts: DataFrame, bytes_per_task: int
) -> DataFrame:
    """Split the ``ends`` of long conversations across partitions, since output size is quadratic in their length.

    Each chunk shuffles a full copy of the transcript, so it must produce enough examples to justify the cost.
    """
    num_partitions = settings.shuffle_partitions(transcripts.sparkSession)
    estimated_bytes = F.size("ends").cast("long") * F.octet_length(
        F.array_join("written", "")
    )
    max_chunks = F.least(
        F.ceil(F.size("ends") / _EXAMPLES_PER_CHUNK), F.lit(num_partitions)
    )
    with_chunk_count = transcripts.withColumn(
        "shares", F.least(max_chunks, F.ceil(estimated_bytes / bytes_per_task))
    )
    chunks = with_chunk_count.filter("shares > 1").withColumn(
        "share", F.explode(F.expr("sequence(0, shares - 1)"))
    )
    repartitioned = chunks.repartition(num_partitions, "conv_id", "share")
    chunk_ends = F.filter("ends", lambda _, i: i % F.col("shares") == F.col("share"))
    return with_chunk_count.filter("shares = 1").unionByName(
        repartitioned.withColumn("ends", chunk_ends).drop("share")
    )


def expand_replies(
    turns: DataFrame,
    keep_unanswered: bool = False,
    bytes_per_task: int = BYTES_PER_TASK,
) -> DataFrame:
    """Create one example per assistant turn in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Each example has ``conv_id``, ``n_turns``, the formatted ``text``, and a loss mask given by ``loss_start``
    (zero-based) and ``loss_length`` in code points. ``is_whole`` flags examples that contain the full conversation.
    With ``keep_unanswered``, a conversation that does not end in a reply gets an extra full example, which is not
    ``trainable`` and has an empty mask, so that no turn is lost. A conversation must fit in one row, as must its
    last example; its examples are distributed across tasks in chunks of about ``bytes_per_task``.

    Null roles and texts are treated as empty, and an empty reply has an empty mask. Null turn numbers sort last,
    ties are broken by role and text, and duplicate rows count as separate turns. A null ``conv_id`` is treated
    as a regular id. Other columns are ignored, and empty input produces no examples.
    """
    transcripts = _rebalance_long_conversations(
        _build_transcripts(turns, keep_unanswered), bytes_per_task
    )
    examples = transcripts.withColumn("place", F.explode("ends")).select(
        "conv_id",
        (F.col("place") + 1).alias("n_turns"),
        F.array_join(F.slice("written", 1, F.col("place") + 1), "").alias("text"),
        F.length(F.get("written", "place")).alias("last_length"),
        F.get("roles", "place").eqNullSafe(ASSISTANT).alias("trainable"),
        (F.col("place") + 1 == F.size("written")).alias("is_whole"),
    )
    template_length = len(TURN_START + ASSISTANT + ROLE_END + TURN_END)
    loss_length = F.when(
        F.col("trainable"), F.col("last_length") - template_length
    ).otherwise(0)
    mask_cols = {
        "loss_start": F.length("text") - len(TURN_END) - loss_length,
        "loss_length": loss_length,
    }
    return examples.withColumns(mask_cols).drop("last_length")


def parse_turns(text: Column | str) -> Column:
    """Parse a formatted transcript into the original ``role`` and ``text`` of each turn."""

    def parse_turn(turn: Column) -> Column:
        header = F.substring_index(turn, ROLE_END, 1)
        role = F.substr(header, F.lit(len(TURN_START) + 1))
        body = F.substr(turn, F.length(header) + len(ROLE_END) + 1)
        return F.struct(_unescape(role).alias("role"), _unescape(body).alias("text"))

    return F.transform(
        F.array_remove(F.split(as_column(text), TURN_END), ""), parse_turn
    )


def extract_target_text() -> Column:
    """Extract the unescaped training target from an example produced by :func:`expand_replies`."""
    return _unescape(F.substr("text", F.col("loss_start") + 1, "loss_length"))


def conversation_digests(examples: DataFrame) -> DataFrame:
    """Compute counts and SHA-256 digests per conversation from examples created with ``keep_unanswered``.

    Reconcile these with the source to verify that formatting is lossless and each reply is trained on exactly once.
    """
    turns = F.when(F.col("is_whole"), parse_turns("text"))
    parsed = examples.select(
        "conv_id",
        turns.alias("turns"),
        F.struct("n_turns", extract_target_text().alias("text")).alias("reply"),
        F.length("text").alias("length"),
    )
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    conversations = parsed.groupBy("conv_id").agg(
        F.max(F.array_size("turns")).cast("long").alias("n_turns"),
        F.max(F.sha2(F.array_join(lines, ""), 256)).alias("turns_sha256"),
        F.array_join(F.sort_array(F.collect_list("reply"))["text"], "").alias(
            "trained"
        ),
        F.sum("length").alias("formatted_chars"),
    )
    loss_exprs = [
        "bigint(length(trained)) AS loss_chars",
        "sha2(trained, 256) AS loss_sha256",
    ]
    return conversations.selectExpr(
        "conv_id", "n_turns", "turns_sha256", *loss_exprs, "formatted_chars"
    )
