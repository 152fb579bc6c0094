"""Chat formatting: conversations become training text with a loss mask."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """How a turn is written, which roles are learned from, and who may follow whom.

    A turn is `<turn ROLE>`, a line feed, the text, `</turn>` and a line feed.
    `moves` holds, for each state (the last role, or `start`), the roles that
    may come next.
    """

    tag: str = "turn"
    learned: tuple[str, ...] = ("assistant",)
    moves: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "start": ("system", "user"),
        "system": ("user",),
        "user": ("assistant",),
        "assistant": ("user",),
    })

    @property
    def closing(self) -> str:
        return f"</{self.tag}>\n"

    def escape(self, text: Column) -> Column:
        """`text` in which no control string occurs: each `<turn` or `</turn`
        gets a backslash after its `<`, in addition to any that stand there."""
        return F.regexp_replace(text, rf"<(\\*/?{self.tag})", r"<\\$1")

    def unescape(self, text: Column) -> Column:
        """The inverse of `escape`: takes one backslash out of each such place."""
        return F.regexp_replace(text, rf"<\\(\\*/?{self.tag})", "<$1")


DEFAULT_TEMPLATE = ChatTemplate()


def _role_name(role: Column) -> Column:
    """A role as it stands in a header: one line without `>`; reversible."""
    for raw, code in (("%", "%25"), (">", "%3E"), ("\n", "%0A")):
        role = F.replace(role, F.lit(raw), F.lit(code))
    return role


def _role_read(role: Column) -> Column:
    for raw, code in (("\n", "%0A"), (">", "%3E"), ("%", "%25")):
        role = F.replace(role, F.lit(code), F.lit(raw))
    return role


def format_chats(turns: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE) -> DataFrame:
    """One row per conversation: `conv_id`, `segments`, `first_bad_turn`.

    `segments` is an array of (text, loss): the formatted conversation is its
    texts joined without anything between, and `loss` marks those to learn
    from, which are the texts of the template's learned roles. `first_bad_turn`
    is the position of the first turn whose role may not follow the one before,
    or null if the whole order is valid; such conversations are formatted as well.

    Turns are ordered by `turn`; equal numbers by role, then text; null numbers
    come first. A null role or text counts as empty. A repeated row is a turn
    of its own. Rows with a null `conv_id` form one conversation. Other columns
    are ignored, and an empty table gives an empty table.
    """
    moves = F.create_map(*[F.lit(x) for state, to in template.moves.items()
                           for x in (state, "\n".join(to))])
    chats = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(
        F.col("turn").alias("turn"), F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text")))).alias("turns"))

    def follows(turn: Column, i: Column) -> Column:
        state = F.when(i == 0, F.lit("start")).otherwise(F.get("turns", i - 1)["role"])
        allowed = F.coalesce(F.split(F.try_element_at(moves, state), "\n"), F.array())
        return F.array_contains(allowed, turn["role"])

    def written(turn: Column) -> Column:
        part = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
        return F.array(
            part(F.concat(F.lit(f"<{template.tag} "), _role_name(turn["role"]), F.lit(">\n")), F.lit(False)),
            part(template.escape(turn["text"]), turn["role"].isin(*template.learned)),
            part(F.lit(template.closing), F.lit(False)))

    # The machine's state after a turn is the turn's role, whether it was
    # allowed or not, so each step needs the turn before it and no more.
    verdicts = F.transform("turns", follows)
    return chats.select(
        "conv_id",
        F.flatten(F.transform("turns", written)).alias("segments"),
        F.nullif(F.array_position(verdicts, F.lit(False)), F.lit(0)).alias("first_bad_turn"))


def read_chats(formatted: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE) -> DataFrame:
    """Parse `conv_id`, `formatted` back into `conv_id`, `turns`: an array of (role, text)."""
    blocks = F.split("formatted", template.closing)
    header = len(template.tag) + 3

    def turn(block: Column) -> Column:
        end = F.instr(block, ">\n")
        return F.struct(
            _role_read(block.substr(F.lit(header), end - header)).alias("role"),
            template.unescape(block.substr(end + 2, F.char_length(block))).alias("text"))

    return formatted.select("conv_id", F.transform(F.slice(blocks, F.lit(1), F.size(blocks) - 1), turn).alias("turns"))


def chat_format_report(turns: DataFrame) -> DataFrame:
    """Format all conversations, then read every figure back from the formatted
    text and the loss mask."""
    template = DEFAULT_TEMPLATE
    out = format_chats(turns, template).withColumn(
        "formatted", F.array_join(F.transform("segments", lambda s: s["text"]), ""))
    learned = F.array_join(F.transform(
        F.filter("segments", lambda s: s["loss"]), lambda s: template.unescape(s["text"])), "")
    out = out.select("conv_id", "formatted", learned.alias("learned"), "first_bad_turn")
    back = read_chats(out.select(F.struct("conv_id", "learned", "first_bad_turn",
                                          F.char_length("formatted").alias("size")).alias("conv_id"), "formatted"))
    whole = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return back.select(
        F.col("conv_id")["conv_id"].alias("conv_id"),
        F.size("turns").cast("long").alias("n_turns"),
        digest(whole).alias("turns_sha256"),
        F.char_length(F.col("conv_id")["learned"]).cast("long").alias("loss_chars"),
        digest(F.col("conv_id")["learned"]).alias("loss_sha256"),
        F.col("conv_id")["size"].cast("long").alias("formatted_chars"),
        F.col("conv_id")["first_bad_turn"].alias("first_bad_turn"))
