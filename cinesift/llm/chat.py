r"""Chat formatting of conversations with typed content parts.

A message's content is a list of parts: text, or an image, an audio clip or a
document kept outside the text.  A visitor turns each part into a piece of the
training string: text goes in as it is, everything else as a placeholder, and
its reference and the number of tokens it expands to are recorded in order.

Template, for each message::

    <|turn|>role<|content|>text and placeholders<|end|>

Texts may hold control strings of this or of other chat templates.  In such a
string a backslash goes behind its first character (``<\|end|>``), one more
where some are there already, so that removing one restores the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN, CONTENT, END = "<|turn|>", "<|content|>", "<|end|>"
ATTACHMENTS = ("image", "audio", "document")
#: Behind their first character: <|name|>, <s>, </s>, [INST], [/INST], <<SYS>>, <</SYS>>.
CONTROL_TAIL = r"(\|[a-z_]+\|>|/?s>|/?INST\]|</?SYS>>)"
PATCH = 28                 # pixels along a side of an image patch, one token each
AUDIO_TOKENS_PER_SECOND = 25
TOKENS_PER_PAGE = 512

PART_TYPE = ("struct<type:string,text:string,reference:string,width:int,height:int,"
             "seconds:double,pages:int>")


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + CONTROL_TAIL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + CONTROL_TAIL, "$1$2$3")


def text_part(text: Column) -> Column:
    """A text as a typed content part."""
    nothing = {name: F.lit(None).cast(kind).alias(name) for name, kind in
               (("reference", "string"), ("width", "int"), ("height", "int"), ("seconds", "double"), ("pages", "int"))}
    return F.struct(F.lit("text").alias("type"), text.alias("text"), *nothing.values())


def visit_part(part: Column) -> Column:
    """(piece, reference, tokens) of one content part.

    An unknown or null type is read as text; a null text is empty.  Missing
    measures of an attachment count as 0.
    """
    number = lambda name: F.coalesce(part[name], F.lit(0))
    kind = F.when(part["type"].isin(*ATTACHMENTS), part["type"])
    tokens = (F.when(kind == "image", F.ceil(number("width") / PATCH) * F.ceil(number("height") / PATCH))
              .when(kind == "audio", F.ceil(number("seconds") * AUDIO_TOKENS_PER_SECOND))
              .when(kind == "document", number("pages") * TOKENS_PER_PAGE))
    piece = F.when(kind.isNotNull(), F.concat(F.lit("<|"), kind, F.lit("|>"))).otherwise(
        escape(F.coalesce(part["text"], F.lit(""))))
    return F.struct(piece.alias("piece"), kind.alias("type"),
                    F.when(kind.isNotNull(), part["reference"]).alias("reference"), tokens.cast("long").alias("tokens"))


def format_chats(messages: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One training string for each conversation.

    ``messages``: conv_id, turn, role and ``content``, an array of parts.
    Returns conv_id, formatted, ``loss_spans`` (start from 0 and length in
    code points of each trained content) and ``attachments`` (type, reference,
    tokens, in the order of their placeholders).  Messages stand in order of
    turn; equal turns by role, then content.  A null role or content is empty.
    """
    role = F.coalesce("role", F.lit(""))
    content = F.coalesce("content", F.array().cast(f"array<{PART_TYPE}>"))
    pieces = messages.select("conv_id", "turn", role.alias("role"),
                             F.transform(content, visit_part).alias("parts"))
    pieces = pieces.select(
        "conv_id", "turn", "role", F.concat(F.lit(TURN), escape(F.col("role")), F.lit(CONTENT)).alias("head"),
        F.array_join("parts.piece", "").alias("body"),
        F.filter(F.transform("parts", lambda p: F.struct(p["type"], p["reference"], p["tokens"])),
                 lambda a: a["type"].isNotNull()).alias("attached"))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "body")
    size = F.length("head") + F.length("body") + len(END)
    placed = pieces.select(
        "*", F.row_number().over(order).alias("n"),
        (F.sum(size).over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.length("body") - len(END)).alias("start"))
    rows = F.array_sort(F.collect_list(F.struct("n", "head", "body", "start", "role", "attached")))
    chats = placed.groupBy("conv_id").agg(rows.alias("rows"))
    return chats.select(
        "conv_id", F.array_join(F.transform("rows", lambda r: F.concat(r["head"], r["body"], F.lit(END))), "").alias("formatted"),
        F.transform(F.filter("rows", lambda r: r["role"] == trained_role),
                    lambda r: F.struct(r["start"].alias("start"), F.length(r["body"]).alias("length"))).alias("loss_spans"),
        F.flatten("rows.attached").alias("attachments"))


def read_turns(formatted: Column) -> Column:
    """(role, text) of every turn of a training string, control strings restored."""
    turns = F.split(formatted, r"<\|end\|>")
    turns = F.slice(turns, 1, F.size(turns) - 1)
    mark = r"^<\|turn\|>([\s\S]*?)<\|content\|>([\s\S]*)$"
    return F.transform(turns, lambda t: F.struct(unescape(F.regexp_extract(t, mark, 1)).alias("role"),
                                                 unescape(F.regexp_extract(t, mark, 2)).alias("text")))


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations (conv_id, turn, role, text) and digest what the strings give back."""
    chats = format_chats(conversations.select("conv_id", "turn", "role", F.array(text_part(F.col("text"))).alias("content")))
    turns = read_turns(F.col("formatted"))
    trained = F.array_join(F.transform("loss_spans", lambda s: unescape(
        F.substring(F.col("formatted"), s["start"].cast("int") + 1, s["length"]))), "")
    return chats.withColumns({"turns": turns, "trained": trained}).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""), 256)
        .alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
