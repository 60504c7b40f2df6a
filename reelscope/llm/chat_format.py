"""Chat training examples from typed messages, with Spark functions only.

A conversation is written as one text.  Each turn is
``<|turn|>role<|text|>content<|end|>`` and a line feed.  Marks start with ``<|``;
inside roles and texts these two characters are written ``<\\|`` and a backslash
is doubled, so content can never close a turn and is restored exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>\n"
#: Tokens that a model spends on one attachment when the message does not say.
ATTACHMENT_TOKENS = {"image": 576, "audio": 750, "document": 1500}
PARTS = "array<struct<type: string, text: string, uri: string, tokens: bigint>>"


def escape(text: Column) -> Column:
    """The text as it stands between marks; a null is an empty text."""
    doubled = F.replace(F.coalesce(text, F.lit("")), F.lit("\\"), F.lit("\\\\"))
    return F.replace(doubled, F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    """Undo :func:`escape`."""
    return F.regexp_replace(text, r"\\([\\|])", "$1")


def text_part(text: Column) -> Column:
    """The content of a message that is one text."""
    return F.array(F.struct(F.lit("text").alias("type"), text.alias("text"),
                            F.lit(None).cast("string").alias("uri"), F.lit(None).cast("long").alias("tokens"))).cast(PARTS)


def _visit(part: Column) -> Column:
    """What one content part adds to the turn: a text itself, an attachment its placeholder."""
    is_text = F.coalesce(part["type"], F.lit("text")) == "text"
    return F.when(is_text, escape(part["text"])).otherwise(F.concat(F.lit("<|"), F.regexp_replace(part["type"], r"\W", "_"), F.lit("|>")))


def _attachments(parts: Column) -> Column:
    """The attachments in order, with the tokens that each placeholder expands to."""
    default = F.create_map(*(F.lit(x) for pair in ATTACHMENT_TOKENS.items() for x in pair))
    return F.transform(F.filter(parts, lambda p: F.coalesce(p["type"], F.lit("text")) != "text"), lambda p: F.struct(
        p["type"].alias("type"), p["uri"].alias("uri"),
        F.coalesce(p["tokens"], F.try_element_at(default, p["type"]).cast("long"), F.lit(1).cast("long")).alias("tokens")))


def format_turns(messages: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                 parts: str = "parts", learn: tuple[str, ...] = ("assistant",)) -> DataFrame:
    """One training example per conversation.

    ``messages`` has one row per turn; ``parts`` is its content, an array of typed
    parts (``type`` text, image, audio or document, ``text``, ``uri``, ``tokens``).
    The result has ``n_turns``, ``formatted``, ``loss_mask`` and ``attachments``.  The
    mask lists, for each turn that the model learns, its index and where in that turn
    the learnt content starts and how long it is, in code points.

    Turns stand in the order of ``turn``, a null first; turns that share a number, and
    repeated rows, are all kept, in the order of role and content.  A null role or
    text is empty; a null or empty content is an empty turn.
    """
    content = F.array_join(F.transform(F.coalesce(F.col(parts), F.array().cast(PARTS)), _visit), "")
    head = F.concat(F.lit(TURN), escape(F.col(role)), F.lit(TEXT))
    turns = messages.select(
        F.col(conversation), F.col(turn).alias("at"), F.coalesce(F.col(role), F.lit("")).alias("role"),
        head.alias("head"), content.alias("content"), _attachments(F.coalesce(F.col(parts), F.array().cast(PARTS))).alias("files"))
    whole = turns.groupBy(conversation).agg(
        F.sort_array(F.collect_list(F.struct("at", "role", "content", "head", "files"))).alias("turns"))
    learnt = F.transform("turns", lambda t, i: F.struct(
        i.alias("turn"), F.char_length(t["head"]).alias("start"), F.char_length(t["content"]).alias("length"), t["role"].alias("role")))
    mask = F.transform(F.filter(learnt, lambda m: m["role"].isin(*learn)), lambda m: F.struct(m["turn"], m["start"], m["length"]))
    return whole.select(
        conversation, F.size("turns").cast("long").alias("n_turns"),
        F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["content"], F.lit(END))), "").alias("formatted"),
        mask.alias("loss_mask"), F.flatten(F.transform("turns", lambda t: t["files"])).alias("attachments"))


def read_turns(formatted: DataFrame) -> DataFrame:
    """Adds what the formatted text says: ``turns`` (role and text of each) and ``learnt`` (the texts under the loss mask)."""
    written = F.filter(F.split("formatted", r"<\|end\|>\n"), lambda t: t != "")
    split = formatted.withColumn("written", written)
    return split.withColumns({
        "turns": F.transform("written", lambda t: F.struct(
            unescape(F.substring_index(F.substring(t, len(TURN) + 1, 2**31 - 1), TEXT, 1)).alias("role"),
            unescape(F.substring_index(t, TEXT, -1)).alias("text"))),
        "learnt": F.transform("loss_mask", lambda m: unescape(F.substring(
            F.element_at("written", m["turn"] + 1), m["start"] + 1, m["length"]))),
    }).drop("written")


def format_digests(messages: DataFrame) -> DataFrame:
    """Formats conversations of plain texts and reads each back: counts and SHA-256 digests of
    all its turns and of what the model learns."""
    read = read_turns(format_turns(messages.withColumn("parts", text_part(F.col("text")))))
    learnt = F.array_join("learnt", "")
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select("conv_id", "n_turns", F.sha2(turns, 256).alias("turns_sha256"),
                       F.char_length(learnt).cast("long").alias("loss_chars"), F.sha2(learnt, 256).alias("loss_sha256"),
                       F.char_length("formatted").cast("long").alias("formatted_chars"))
