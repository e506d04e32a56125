r"""Chat formatting for turns made of typed content parts.

A turn is rendered as ``<turn><role>ROLE</role>CONTENT</turn>`` followed by a newline. The content is the turn's parts
in order, one per line: text verbatim, and an ``<image/>``, ``<audio/>`` or ``<document/>`` placeholder for each
attachment. The n-th placeholder in a conversation corresponds to the n-th element of its ``attachments``.

Marker prefixes in a text or role are escaped by inserting a backslash after the ``<``: ``</turn>`` becomes
``<\/turn>``, and ``<\/turn>`` becomes ``<\\/turn>``. Escaping is fully reversible and leaves other text unchanged.
"""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.columns import coalesce_to_empty
from ledgerloom.llm.tokens import token_count

PART_SCHEMA = "struct<type: string, text: string, ref: string, width: int, height: int, seconds: double, pages: int>"
TRAINED_ROLE = "assistant"

_OPEN = "<turn><role>"
_CONTENT = "</role>"
_CLOSE = "</turn>\n"
_ATTACHMENT_TYPES = "image|audio|document"
_MARKER_NAME_PATTERN = f"/?(?:turn|role|{_ATTACHMENT_TYPES})"


def escape_markers(text: Column) -> Column:
    return F.regexp_replace(text, rf"<(?=\\*+{_MARKER_NAME_PATTERN})", r"<\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"<\\(?=\\*+{_MARKER_NAME_PATTERN})", "<")


@dataclass(frozen=True)
class PartVisitor:
    """Flattens a content part into its rendered text (``written``) and, for attachments, its count of ``tokens``.

    The fields describe the model's encoders. Override a ``visit_`` method for a model that counts tokens differently.
    """

    patch_pixels: int = 28
    max_image_tokens: int = 1280
    audio_tokens_per_second: float = 25.0
    tokens_per_page: int = 1024

    def visit(self, part: Column) -> Column:
        """Dispatch on the part's type. Null parts and parts with a null or unknown type are treated as text."""
        part_type = part["type"]
        return (
            F.when(part_type == "image", self.visit_image(part))
            .when(part_type == "audio", self.visit_audio(part))
            .when(part_type == "document", self.visit_document(part))
            .otherwise(self.visit_text(part))
        )

    def visit_text(self, part: Column) -> Column:
        return self._flat(
            "text",
            escape_markers(F.coalesce(part["text"], F.lit(""))),
            F.lit(None),
            F.lit(0),
        )

    def visit_image(self, part: Column) -> Column:
        """Count one token per patch, capped at ``max_image_tokens``. Images of unknown size count as the maximum."""
        num_patches = F.ceil(part["width"] / self.patch_pixels) * F.ceil(
            part["height"] / self.patch_pixels
        )
        return self._attachment(
            "image", part, F.least(num_patches, F.lit(self.max_image_tokens))
        )

    def visit_audio(self, part: Column) -> Column:
        seconds = F.least(
            F.nanvl(F.coalesce(part["seconds"], F.lit(0.0)), F.lit(0.0)), F.lit(1e9)
        )
        return self._attachment(
            "audio", part, F.ceil(seconds * self.audio_tokens_per_second)
        )

    def visit_document(self, part: Column) -> Column:
        pages = F.greatest(part["pages"], F.lit(1)).cast("long")
        return self._attachment("document", part, pages * self.tokens_per_page)

    def _attachment(self, part_type: str, part: Column, tokens: Column) -> Column:
        return self._flat(
            part_type,
            F.lit(f"<{part_type}/>"),
            part["ref"],
            F.greatest(tokens, F.lit(1)),
        )

    @staticmethod
    def _flat(part_type: str, rendered: Column, ref: Column, tokens: Column) -> Column:
        fields = F.struct(F.lit(part_type), rendered, ref, tokens)
        return fields.cast(
            "struct<type: string, written: string, ref: string, tokens: long>"
        )


def to_text_turns(df: DataFrame) -> DataFrame:
    """Convert rows of ``conv_id``, ``turn``, ``role`` and ``text`` to turns with a single text part."""
    part = F.struct(F.lit("text"), "text", *[F.lit(None)] * 5).cast(PART_SCHEMA)
    return df.select("conv_id", "turn", "role", F.array(part).alias("parts"))


def format_turns(
    turns_df: DataFrame,
    visitor: PartVisitor = PartVisitor(),
    tokenizer: str | None = None,
) -> DataFrame:
    """Format each row of ``conv_id``, ``turn``, ``role`` and ``parts`` (an array of ``PART_SCHEMA``) independently.

    Returns the columns of :func:`format_conversations` per turn, without a shuffle. Use this when a conversation may
    be too large for a single row.
    """
    parts = F.coalesce(F.col("parts"), F.array().cast(f"array<{PART_SCHEMA}>"))
    flat_parts = F.transform(parts, visitor.visit)
    df = turns_df.select(
        "conv_id",
        "turn",
        coalesce_to_empty("role").alias("role"),
        flat_parts.alias("flat"),
    )
    df = df.withColumn(
        "head", F.concat(F.lit(_OPEN), escape_markers(F.col("role")), F.lit(_CONTENT))
    )
    starts = F.aggregate(
        "flat",
        F.array(F.length("head").cast("long")),
        lambda acc, part: F.array_append(
            acc, F.element_at(acc, -1) + F.length(part["written"]) + 1
        ),
    )
    with_starts = F.zip_with(
        "flat",
        F.slice(starts, 1, F.size("flat")),
        lambda part, start: part.withField("start", start),
    )
    df = df.withColumn("flat", with_starts)

    loss_parts = F.filter(
        "flat", lambda part: (F.col("role") == TRAINED_ROLE) & (part["type"] == "text")
    )
    df = df.withColumns(
        {
            "formatted": F.concat(
                "head", F.array_join("flat.written", "\n"), F.lit(_CLOSE)
            ),
            "loss_spans": F.transform(
                loss_parts,
                lambda part: F.struct(
                    part["start"].alias("start"),
                    F.length(part["written"]).alias("length"),
                ),
            ),
            "attachments": F.transform(
                F.filter("flat", lambda part: part["type"] != "text"),
                lambda part: part.dropFields("written"),
            ),
        }
    )
    text_only = F.regexp_replace("formatted", f"<(?:{_ATTACHMENT_TYPES})/>", "")
    attachment_tokens = F.aggregate(
        "attachments.tokens", F.lit(0).cast("long"), lambda acc, tokens: acc + tokens
    )
    n_tokens = (
        token_count(turns_df.sparkSession, text_only, tokenizer) + attachment_tokens
    )
    return df.select(
        "conv_id",
        "turn",
        "formatted",
        "loss_spans",
        "attachments",
        n_tokens.alias("n_tokens"),
    )


def format_conversations(
    turns_df: DataFrame,
    visitor: PartVisitor = PartVisitor(),
    tokenizer: str | None = None,
) -> DataFrame:
    """Aggregate turns into one training example per ``conv_id``.

    Each example has ``n_turns``, the ``formatted`` text, ``loss_spans`` (``start`` and ``length`` in code points)
    covering the assistant's text parts, ``attachments`` (``type``, ``ref``, ``tokens``, ``start``) in placeholder
    order, and ``n_tokens``: the text tokens of all turns plus the attachment tokens.

    Every row counts as a turn, including duplicates. Turns are ordered by ``turn``, nulls last, with ties broken by
    formatted text. A null role, text or parts array is treated as empty, and rows with a null ``conv_id`` form one
    conversation. Other columns are ignored, and empty input produces no rows.
    """
    sort_keys = [
        F.isnull("turn").alias("unnumbered"),
        F.col("turn"),
        F.col("formatted"),
        F.col("attachments"),
    ]
    preceding_window = (
        Window.partitionBy("conv_id")
        .orderBy(*sort_keys)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset = F.coalesce(F.sum(F.length("formatted")).over(preceding_window), F.lit(0))
    formatted_df = format_turns(turns_df, visitor, tokenizer).withColumn(
        "offset", offset
    )

    def shift_starts(col_name: str) -> Column:
        return F.transform(
            col_name, lambda x: x.withField("start", x["start"] + F.col("offset"))
        ).alias(col_name)

    turn = F.struct(
        "offset", "formatted", shift_starts("loss_spans"), shift_starts("attachments")
    )
    conversations_df = formatted_df.groupBy("conv_id").agg(
        F.count("*").alias("n_turns"),
        F.sort_array(F.collect_list(turn)).alias("turns"),
        F.sum("n_tokens").alias("n_tokens"),
    )
    return conversations_df.select(
        "conv_id",
        "n_turns",
        F.array_join("turns.formatted", "").alias("formatted"),
        F.flatten("turns.loss_spans").alias("loss_spans"),
        F.flatten("turns.attachments").alias("attachments"),
        "n_tokens",
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation back into an array of ``role`` and ``text``, both unescaped."""

    def parse_turn(turn: Column) -> Column:
        role, text = (
            F.split_part(turn, F.lit(_CONTENT), F.lit(part_num)) for part_num in (1, 2)
        )
        return F.struct(
            unescape(F.substr(role, F.lit(len(_OPEN) + 1))).alias("role"),
            unescape(text).alias("text"),
        )

    return F.transform(F.array_remove(F.split(formatted, _CLOSE), ""), parse_turn)


def extract_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """Return the unescaped text covered by the loss mask, concatenated in order without a separator."""

    # Use a UDF because Spark's substring rescans code points from the start on every call, which is quadratic for
    # many spans.
    @F.arrow_udf("array<string>")
    def slice_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = zip(texts.to_pylist(), spans.to_pylist())
        slices = [
            [text[span["start"] : span["start"] + span["length"]] for span in row_spans]
            for text, row_spans in rows
        ]
        return pa.array(slices, pa.list_(pa.string()))

    return F.array_join(F.transform(slice_spans(formatted, loss_spans), unescape), "")


def compute_round_trip_digests(examples_df: DataFrame) -> DataFrame:
    """Parse formatted conversations and compute SHA-256 digests of their turns and of the text in their loss spans.

    ``turns_sha256`` covers each turn's role and text, each followed by a newline. Comparing both digests with those of
    the input verifies that formatting is lossless.
    """
    formatted = F.col("formatted")
    spans = F.col("loss_spans")
    parsed_df = examples_df.withColumns(
        {"turns": parse_turns(formatted), "loss": extract_loss_text(formatted, spans)}
    )
    turn_strings = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    return parsed_df.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(turn_strings, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "n_tokens",
    )
