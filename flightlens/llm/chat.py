"""Format conversations with typed content parts into one training text each.

Every message is ``<|im_start|>role\\ncontent<|im_end|>\\n``. A message's parts are visited in order:
text parts are written with their control strings escaped, other parts leave a placeholder and are
recorded as attachments with the number of tokens the placeholder expands to.
Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
# Stands for a line break inside a role, since a line break ends the role.
LINE_BREAK = "<|n|>"
PART = ("struct<type:string,text:string,ref:string,width:int,height:int,seconds:double,pages:int>")
IMAGE_PATCH = 28
AUDIO_TOKENS_PER_SECOND = 25
DOCUMENT_TOKENS_PER_PAGE = 1_000


def escape(text: Column) -> Column:
    """Text in which no control string can start: ``<|`` gets a backslash, ``<\\|`` a second one."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def text_part(text: Column) -> Column:
    """A message content of one text part."""
    fields = F.struct(F.lit("text").alias("type"), F.coalesce(text, F.lit("")).alias("text"), *(
        F.lit(None).alias(name) for name in ("ref", "width", "height", "seconds", "pages")))
    return F.array(fields).cast(f"array<{PART}>")


def _expanded_tokens(part: Column) -> Column:
    side = lambda length: F.ceil(F.coalesce(part[length], F.lit(1)) / IMAGE_PATCH)
    return (F.when(part["type"] == "image", side("width") * side("height"))
            .when(part["type"] == "audio", F.ceil(F.coalesce(part["seconds"], F.lit(0.0)) * AUDIO_TOKENS_PER_SECOND))
            .when(part["type"] == "document", F.coalesce(part["pages"], F.lit(1)) * DOCUMENT_TOKENS_PER_PAGE)
            .otherwise(F.lit(0)).cast("long"))


def _visited(part: Column) -> Column:
    is_text = F.coalesce(part["type"], F.lit("text")) == "text"
    return F.when(is_text, escape(F.coalesce(part["text"], F.lit("")))).otherwise(
        F.concat(F.lit("<|"), F.regexp_replace(part["type"], r"[<|>\s]", "_"), F.lit("|>")))


def format_conversations(messages: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         parts_col: str = "parts", learned_role: str = "assistant") -> DataFrame:
    """One row per conversation: (``conv_col``, segments, attachments, expanded_tokens).

    ``segments`` are pieces of the formatted text in order, each marked by ``loss``: a trainer
    learns only the contents of ``learned_role``. Joined, they are the formatted text.
    ``attachments`` lists every part that is not text as (turn, position, type, ref, tokens).
    Text parts that follow each other are joined by a line break. Messages go by turn, those of
    one turn by role and content, repeats kept; null turns and roles come first, and a null role
    reads as empty. A null or empty content is an empty text, an unknown part type a placeholder
    of no tokens. Null conversation ids form one conversation. Other columns are ignored.
    A conversation is one training sample and so has to fit in one row.
    """
    parts = F.coalesce(F.col(parts_col), F.array().cast(f"array<{PART}>"))
    both_text = lambda i: ((F.coalesce(parts[i]["type"], F.lit("text")) == "text")
                           & (F.coalesce(parts[i - 1]["type"], F.lit("text")) == "text"))
    content = F.array_join(F.transform(parts, lambda part, i: F.concat(
        F.when((i > 0) & both_text(F.greatest(i, F.lit(1))), "\n").otherwise(""), _visited(part))), "")
    attached = F.filter(F.transform(parts, lambda part, i: F.struct(
        F.col(turn_col).alias("turn"), i.alias("position"), part["type"].alias("type"), part["ref"].alias("ref"),
        _expanded_tokens(part).alias("tokens"))), lambda a: a["type"] != "text")
    role = F.replace(escape(F.coalesce(F.col(role_col), F.lit(""))), F.lit("\n"), F.lit(LINE_BREAK))
    turns = messages.select(F.col(conv_col), F.struct(
        F.col(turn_col).alias("turn"), F.col(role_col).alias("by"), content.alias("content"), role.alias("role"),
        attached.alias("attached")).alias("message"))
    ordered = turns.groupBy(conv_col).agg(F.sort_array(F.collect_list("message")).alias("messages"))
    segment = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    no = F.lit(False)
    return ordered.select(
        conv_col,
        F.flatten(F.transform("messages", lambda m: F.array(
            segment(F.concat(F.lit(START), m["role"], F.lit("\n")), no),
            segment(m["content"], m["role"] == learned_role),
            segment(F.lit(END), no)))).alias("segments"),
        F.flatten(F.transform("messages", lambda m: m["attached"])).alias("attachments"),
    ).withColumn("expanded_tokens", F.aggregate("attachments", F.lit(0).cast("long"), lambda n, a: n + a["tokens"]))


def formatted_text(segments: Column) -> Column:
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def learned_text(segments: Column) -> Column:
    """All text under the loss mask, as it was before escaping."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")


def read_turns(formatted: Column) -> Column:
    """The messages of a formatted text, as an array of (role, text)."""
    blocks = F.filter(F.split(formatted, r"<\|im_end\|>\n"), lambda b: b != "")
    header = lambda block: F.instr(block, "\n")
    return F.transform(blocks, lambda block: F.struct(
        unescape(F.replace(F.substring(F.substring_index(block, "\n", 1), len(START) + 1, 2**31 - 1),
                           F.lit(LINE_BREAK), F.lit("\n"))).alias("role"),
        unescape(F.substring(block, header(block) + 1, F.length(block))).alias("text")))


def conversation_digests(messages: DataFrame) -> DataFrame:
    """Format text conversations and describe each by counts and digests read back from the output."""
    output = format_conversations(messages.withColumn("parts", text_part(F.col("text"))))
    formatted, learned, turns = F.col("formatted"), F.col("learned"), F.col("turns")
    listed = F.array_join(F.transform(turns, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return (output.select("conv_id", formatted_text(F.col("segments")).alias("formatted"),
                          learned_text(F.col("segments")).alias("learned"))
            .withColumn("turns", read_turns(formatted))
            .select("conv_id", F.size(turns).cast("long").alias("n_turns"), F.sha2(listed, 256).alias("turns_sha256"),
                    F.length(learned).cast("long").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"),
                    F.length(formatted).cast("long").alias("formatted_chars")))
