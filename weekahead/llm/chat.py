"""Chat formatting with round-trip validation, using only built-in DataFrame functions.

Each turn is rendered, parsed back and compared with its source. Content that the parser would read
as template structure is escaped progressively until the turn round-trips. Safe content is therefore
left unchanged, and no text can inject a turn.
"""

from codecs import BOM_UTF32_BE
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    asc_nulls_last,
    col,
    collect_list,
    concat,
    count_if,
    decode,
    encode,
    floor,
    format_string,
    get,
    lit,
    raise_error,
    replace,
    sort_array,
    split,
    struct,
    substring,
    substring_index,
    transform,
    when,
)

from weekahead.llm.batches import null_to_empty


@dataclass(frozen=True)
class ChatTemplate:
    """A chat template with the grammar ``(turn_start role role_end text turn_end separator)*``.

    ``reserved`` lists additional control strings that must never appear unescaped in a role or a
    text. A control string is escaped by replacing its first character with a numeric character
    reference, such as ``&#60;``.
    """

    turn_start: str
    role_end: str
    turn_end: str
    separator: str = ""
    reserved: tuple[str, ...] = ()

    def render(self, turn: Column) -> Column:
        """Render a struct of ``role`` and ``text`` as one formatted turn."""
        prefix = lit(self.turn_start)
        suffix = lit(self.turn_end + self.separator)
        return concat(prefix, turn["role"], lit(self.role_end), turn["text"], suffix)

    def parse(self, formatted: Column | str) -> Column:
        """Parse a formatted conversation into an array of unescaped ``role`` and ``text`` structs.

        Every ``turn_start`` opens a turn, and any other control string ends the current field.
        """
        raw_turns = F.filter(
            split(formatted, _quote_regex(self.turn_start)), lambda _, i: i > 0
        )
        fields = transform(
            raw_turns, lambda turn: split(turn, _quote_regex(self.role_end), 2)
        )
        return transform(
            fields,
            lambda pair: _turn_struct(
                self._field(get(pair, 0)), self._field(get(pair, 1))
            ),
        )

    def escape(self, role: Column, text: Column, escape_references: bool) -> Column:
        """Escape a turn's control strings and, optionally, the character reference prefix ``&#``."""
        controls = ["&#"] * escape_references + self._controls
        return _turn_struct(
            _escape_control_strings(role, [*controls, self.role_end]),
            _escape_control_strings(text, controls),
        )

    def unescape(self, content: Column) -> Column:
        """Restore an escaped role or text to its original value."""
        first_chars = dict.fromkeys(
            control[0] for control in [*self._controls, self.role_end, "&"]
        )
        for char in first_chars:
            content = replace(content, lit(_to_char_reference(char)), lit(char))
        return content

    @property
    def _controls(self) -> list[str]:
        return [self.turn_start, self.turn_end, *self.reserved]

    def _field(self, raw: Column) -> Column:
        for control in self._controls[1:]:
            raw = substring_index(raw, control, 1)
        return self.unescape(raw)


CHATML = ChatTemplate("<|im_start|>", "\n", "<|im_end|>", "\n", ("<|endoftext|>",))
HEADER_STYLE = ChatTemplate(
    "<|start_header_id|>",
    "<|end_header_id|>\n\n",
    "<|eot_id|>",
    reserved=("<|end_header_id|>", "<|begin_of_text|>", "<|end_of_text|>"),
)


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = CHATML,
    loss_roles: tuple[str, ...] = ("assistant",),
    turns_per_part: int | None = 10_000,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text`` as training examples.

    The result has ``conv_id``, ``part``, the ``formatted`` text, the ``n_escaped`` turn count, and
    ``loss_spans``: the zero-based ``start`` and ``length``, in code points, of each text whose role
    is in ``loss_roles``. To bound how much of a conversation one task collects, part ``n`` starts at
    turn number ``n * turns_per_part``; concatenating the parts in order gives the full conversation.
    If ``turns_per_part`` is None, every conversation is a single part 0.

    Null roles and texts are treated as empty. Turns with a null number come last, in a null part,
    and ties are broken by role and text. Duplicate rows are preserved, and rows with a null
    ``conv_id`` form one conversation. Other columns are not read. The job fails if an ambiguous
    template produces a text that does not parse back to its source.
    """
    keys = ["conv_id", "part"]
    part = (
        floor(col("turn") / turns_per_part) if turns_per_part else lit(0).cast("long")
    )
    partitioned = turns.select(
        "conv_id",
        part.alias("part"),
        "turn",
        _turn_struct(null_to_empty("role"), null_to_empty("text")).alias("source"),
    ).repartition(*keys)
    escaped = partitioned.withColumn("safe", _escape_minimally(col("source"), template))
    rendered = escaped.withColumn("rendered", template.render(col("safe")))

    turn_window = Window.partitionBy(*keys).orderBy(asc_nulls_last("turn"), "source")
    end = F.sum(F.length("rendered")).over(
        turn_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    length = F.length("safe.text").cast("long")
    start = col("end") - len(template.turn_end + template.separator) - length
    span = when(
        col("source.role").isin(*loss_roles),
        struct(start.alias("start"), length.alias("length")),
    )
    turn_record = struct("end", "rendered", "source", span.alias("span"))
    conversations = (
        rendered.withColumn("end", end)
        .groupBy(*keys)
        .agg(
            sort_array(collect_list(turn_record)).alias("turns"),
            count_if(col("safe") != col("source")).alias("n_escaped"),
        )
        .withColumn("formatted", array_join("turns.rendered", ""))
    )
    error_message = format_string(
        "Conversation %s does not survive its template.", "conv_id"
    )
    validated = when(
        template.parse("formatted") == col("turns.source"), col("formatted")
    )
    return conversations.select(
        *keys,
        validated.otherwise(raise_error(error_message)).alias("formatted"),
        array_compact("turns.span").alias("loss_spans"),
        "n_escaped",
    )


def extract_loss_texts(
    formatted: Column | str, loss_spans: Column | str, template: ChatTemplate = CHATML
) -> Column:
    """Return the array of unescaped texts covered by a conversation's loss mask.

    The conversation is encoded once as fixed-width UTF-32. Each span can then be located without
    scanning the preceding characters, so the run time is linear in the number of turns.
    """

    def extract_span(utf32: Column, span: Column) -> Column:
        span_bytes = substring(utf32, 4 * span["start"] + 1, 4 * span["length"])
        # The decoder strips one leading byte order mark, so prepend one to preserve the text's own.
        return template.unescape(
            decode(concat(lit(BOM_UTF32_BE), span_bytes), "UTF-32")
        )

    encoded = array(encode(formatted, "UTF-32"))
    return transform(
        encoded,
        lambda utf32: transform(loss_spans, lambda span: extract_span(utf32, span)),
    )[0]


def _escape_minimally(source: Column, template: ChatTemplate) -> Column:
    """Apply the lowest escaping level (none, partial or full) at which the turn round-trips."""

    def round_trips(candidate: Column) -> Column:
        return template.parse(template.render(candidate)) == array(source)

    partial, full = (
        template.escape(source["role"], source["text"], escape_refs)
        for escape_refs in (False, True)
    )
    return (
        when(round_trips(source), source)
        .when(round_trips(partial), partial)
        .otherwise(full)
    )


def _turn_struct(role: Column, text: Column) -> Column:
    return struct(role.alias("role"), text.alias("text"))


def _escape_control_strings(content: Column, controls: list[str]) -> Column:
    for control in controls:
        content = replace(
            content, lit(control), lit(_to_char_reference(control[0]) + control[1:])
        )
    return content


def _to_char_reference(character: str) -> str:
    return f"&#{ord(character)};"


def _quote_regex(literal: str) -> str:
    return rf"\Q{literal}\E"
