"""Chat formatting whose output can always be read back into the same turns."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.common import text_of


@dataclass(frozen=True)
class Template:
    """A turn is ``<s>[INST] role [/INST]text</s>``.

    ``control`` matches every string that the template gives a meaning, with any number of
    backslashes after its first character.  Escaping adds one backslash there and reading
    takes one away, so both work on texts that hold escaped strings already."""

    open: str = "<s>[INST] "
    header_end: str = " [/INST]"
    close: str = "</s>"
    control: str = r"(<|\[)(\\*)(/?s>|/?INST\])"
    bare: str = r"<s>|</s>|\[/?INST\]"
    escaped: str = r"(<|\[)\\(\\*)(/?s>|/?INST\])"

    def escape(self, text: Column) -> Column:
        return F.regexp_replace(text, self.control, r"$1\\$2$3")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, self.escaped, "$1$2$3")

    def _plain(self, text: Column) -> Column:
        return F.when(~F.regexp_like(text, F.lit(self.bare)), self.unescape(text))

    def render(self, role: Column, text: Column) -> Column:
        return F.concat(F.lit(self.open), role, F.lit(self.header_end), text, F.lit(self.close))

    def parse(self, formatted: Column) -> Column:
        """The turns of a formatted conversation as array<struct<role, text>>.

        A role or text with an unescaped control string is against the grammar and reads as null."""
        pieces = F.split(formatted, self.close)
        turns = F.slice(pieces, 1, F.greatest(F.size(pieces) - 1, F.lit(0)))

        def turn(piece: Column) -> Column:
            end = F.instr(piece, self.header_end)
            role = F.substring(piece, F.lit(len(self.open) + 1), end - len(self.open) - 1)
            text = F.substring(piece, end + len(self.header_end), F.length(piece))
            return F.struct(self._plain(role).alias("role"), self._plain(text).alias("text"))
        return F.transform(turns, turn)


def format_chats(turns: DataFrame, template: Template = Template(), trained_role: str = "assistant") -> DataFrame:
    """One row per conversation: ``conv_id, formatted, loss_spans``.

    Each turn is first rendered as it is and read back.  Where the parser does not recover
    the same role and text, because they hold the template's own control strings, they are
    escaped.  The whole conversation is then parsed again and compared with its source; a
    difference raises an error, so no text that reads back differently is ever returned.

    ``loss_spans`` lists the code-point ranges (``start`` from 0, ``end`` exclusive) of the
    texts of ``trained_role`` inside ``formatted``.  Turns are ordered by turn, then role and
    text, so repeated turns have a fixed order.  Null roles and texts count as empty, a null
    ``conv_id`` is a conversation of its own, and other columns are ignored."""
    rows = turns.select("conv_id", "turn", text_of("role").alias("role"), text_of("text").alias("text"))
    back = template.parse(template.render(F.col("role"), F.col("text")))
    intact = (F.size(back) == 1) & (F.try_element_at(back, F.lit(1)) == F.struct("role", "text"))
    rows = (rows.withColumn("_intact", F.coalesce(intact, F.lit(False)))
            .withColumn("_role", F.when(F.col("_intact"), F.col("role")).otherwise(template.escape(F.col("role"))))
            .withColumn("_text", F.when(F.col("_intact"), F.col("text")).otherwise(template.escape(F.col("text"))))
            .withColumn("_turn", template.render(F.col("_role"), F.col("_text"))))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    end = F.sum(F.length("_turn")).over(order.rowsBetween(Window.unboundedPreceding, 0)) - len(template.close)
    rows = rows.withColumn("_place", F.row_number().over(order)).withColumn("_end", end)
    span = F.when(F.col("role") == trained_role, F.struct((F.col("_end") - F.length("_text")).alias("start"), F.col("_end").alias("end")))
    chats = rows.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("_place", "_turn", "role", "text", span.alias("span")))).alias("_turns"))
    chats = chats.select("conv_id", "_turns", F.array_join(F.col("_turns._turn"), "").alias("formatted"))
    source = F.transform("_turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    checked = F.when(template.parse(F.col("formatted")) == source, F.col("formatted")).otherwise(
        F.raise_error(F.lit("a formatted conversation does not read back as its source")).cast("string"))
    return chats.select("conv_id", checked.alias("formatted"),
                        F.filter(F.col("_turns.span"), lambda s: s.isNotNull()).alias("loss_spans"))


def read_back(chats: DataFrame, template: Template = Template()) -> DataFrame:
    """Digests of what formatted conversations hold, taken from their formatted text alone.

    ``turns_sha256`` covers role, newline, text, newline of every turn; ``loss_sha256`` covers
    the unescaped texts under the loss spans, one after the other."""
    turns = template.parse(F.col("formatted"))
    masked = F.array_join(F.transform("loss_spans", lambda s: template.unescape(
        F.substring(F.col("formatted"), (s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int")))), "")
    return (chats.withColumn("_read", turns).withColumn("_loss", masked)
            .select("conv_id", F.size("_read").cast("long").alias("n_turns"),
                    F.sha2(F.array_join(F.transform("_read", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""), 256)
                    .alias("turns_sha256"),
                    F.length("_loss").cast("long").alias("loss_chars"), F.sha2("_loss", 256).alias("loss_sha256"),
                    F.length("formatted").cast("long").alias("formatted_chars")))
