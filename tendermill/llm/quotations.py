"""Conversations in reply order, rebuilt from the passages that messages quote, in built-in functions only.

A quoted line starts with one ``>`` per level of nesting, outside any code fence. Quotes get wrapped anew on their way,
so a passage is matched by a hash of just its letters and digits in lower case. They also get trimmed, so in
conversations where that leaves a quote untraced, passages are matched by the hashes of their sentences and of their
lines as well. Only conversations that quote are parsed, only hashes are joined, and the texts are shuffled once.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    array_remove,
    bool_or,
    btrim,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    expr,
    format_string,
    isnotnull,
    isnull,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    rtrim,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from tendermill.operators.joins import (
    broadcast_if_small,
    lookup,
    lookup_null_safe,
    prefilter_by_keys,
)
from tendermill.operators.ordered import running_max, ordered, running_sum
from tendermill.operators.shaping import alias_columns, union_by_name
from tendermill.workspace import stage

MIN_MATCHED_FRACTION = 0.5
MESSAGES_PER_PART = 64
MESSAGE_TEMPLATE = "<|%s|>\n%s<|end|>\n"

# A conversation up to this weight is put in order as one array. The limit chooses how, never which order results.
MAX_ARRAY_BYTES = 4 << 20

# What a message weighs beside its text. It bounds the length of such an array.
_MESSAGE_OVERHEAD_BYTES = 16 << 10
_QUOTE_MARKER_PATTERN = r"[ \t]*+>"
_FENCED_CODE_PATTERN = (
    r"[ \t]*+(?<fence>```(?!.*`)|~~~).*\n(?:(?![ \t]*+\k<fence>).*\n)*+(?:.*\n)?"
)
# A run of lines on one level. Beyond the fourth, their marks must also be spaced alike.
_PASSAGE_PATTERN = "(?d)" + "|".join(
    [
        rf"(?:{_FENCED_CODE_PATTERN}|(?!{_QUOTE_MARKER_PATTERN}).*\n)++",
        *[
            rf"(?:(?:{_QUOTE_MARKER_PATTERN}){{{level}}}(?!{_QUOTE_MARKER_PATTERN}).*\n)++"
            for level in range(1, 5)
        ],
        rf"(?<marks>(?:{_QUOTE_MARKER_PATTERN})++).*\n(?:\k<marks>(?!{_QUOTE_MARKER_PATTERN}).*\n)*+",
    ]
)
# The line with which mail programs introduce a quote, in English, German, French and Spanish, at a passage's end.
_ATTRIBUTION_PATTERN = r"(?md)^(?=.*: *+\n[ \t>\n]*+\z).*(?:wrote|writes|schrieb.*|a écrit|escribió) ?: *+\n[ \t>\n]*+\z"
_SENTENCE_TERMINATORS = ".!?。！？"


def _with_message_key(conversations: DataFrame) -> DataFrame:
    """Rows with a ``message`` key that sorts a conversation by turn."""
    content = xxhash64("role", isnull("role"), "text")
    key = struct(
        "conv_id", isnull("turn").alias("lacks_turn"), "turn", content.alias("content")
    )
    return conversations.select(
        "conv_id", "role", *alias_columns(message=key, text=coalesce("text", lit("")))
    )


def _may_contain_quote() -> Column:
    return col("text").contains(">") & col("text").rlike(
        rf"(?:\A|[\r\n]){_QUOTE_MARKER_PATTERN}"
    )


def _split_passages() -> Column:
    text = col("text")
    lines = concat(
        when(text.contains("\r"), regexp_replace(text, r"\r\n?", "\n")).otherwise(text),
        lit("\n"),
    )
    return when(
        text.contains(">"), regexp_extract_all(lines, lit(_PASSAGE_PATTERN), 0)
    ).otherwise(array(lines))


def _strip_attribution(passage: Column) -> Column:
    may_have_one = rtrim(passage, lit(" \t>\n")).endswith(":")
    return when(
        may_have_one, regexp_replace(passage, _ATTRIBUTION_PATTERN, "")
    ).otherwise(passage)


def _extract_passages(messages: DataFrame, kept: str) -> DataFrame:
    """Each run of lines on one quote ``level``, as ``plain`` letters and digits with the ``kept`` characters."""
    level = regexp_count(regexp_extract("passage", r"\A[ \t>]*", 0), lit(">"))
    plain = lower(
        regexp_replace(
            _strip_attribution(col("passage")), rf"[^a-z\p{{L}}\p{{N}}{kept}]+", ""
        )
    )
    split = messages.select(
        "conv_id",
        "message",
        posexplode(_split_passages()).alias("passage_no", "passage"),
    )
    return split.select(
        "conv_id", "message", "passage_no", *alias_columns(level=level, plain=plain)
    )


def _strip_sentence_breaks(plain: Column | str) -> Column:
    return regexp_replace(plain, f"[\n{_SENTENCE_TERMINATORS}]+", "")


def _with_quote_sources(fingerprints: DataFrame) -> DataFrame:
    """The quoted fingerprints with their ``source``: the first message to write one, if that is an earlier one."""
    originals = (
        fingerprints.where("level = 0")
        .groupBy("conv_id", "fingerprint")
        .agg(F.min("message").alias("source"))
    )
    quoted = lookup_null_safe(
        fingerprints.where("level > 0"), originals, ["conv_id", "fingerprint"], "left"
    )
    return quoted.withColumn("source", expr("if(source < message, source, NULL)"))


def _match_whole_quotes(messages: DataFrame) -> DataFrame:
    """Every quoted passage, with a ``source`` if it is the whole of a passage there, and whether it ``is_blank``."""
    hashed = stage(
        _extract_passages(messages, "")
        .withColumn("fingerprint", xxhash64("plain"))
        .drop("plain"),
        "passages",
    )
    judged = hashed.withColumn("is_blank", expr("fingerprint = xxhash64('')"))
    return stage(
        _with_quote_sources(judged.where("level > 0 OR NOT is_blank")).drop(
            "fingerprint"
        ),
        "quotes",
    )


def _match_partial_quotes(messages: DataFrame) -> DataFrame:
    """The quoted passages of which a ``source`` wrote enough sentences (``cut`` 0) or lines (``cut`` 1)."""
    cuts = array(
        F.split("plain", f"[{_SENTENCE_TERMINATORS}]|\n\n"), F.split("plain", "\n")
    )
    sized = _extract_passages(messages, f"\n{_SENTENCE_TERMINATORS}").withColumn(
        "size", length(_strip_sentence_breaks("plain"))
    )
    parts = sized.select("*", posexplode(cuts).alias("cut", "parts")).select(
        "*",
        explode(array_remove(transform("parts", _strip_sentence_breaks), "")).alias(
            "part"
        ),
    )
    passage = ("message", "passage_no", "level", "size", "cut")
    hashed = parts.select(
        "conv_id",
        *passage,
        *alias_columns(fingerprint=xxhash64("part"), letters=length("part")),
    )
    matches = (
        _with_quote_sources(hashed)
        .groupBy(*passage, "source")
        .agg(F.sum("letters").alias("matched"))
    )
    return matches.where(col("matched") >= MIN_MATCHED_FRACTION * col("size"))


def _build_reply_links(messages: DataFrame) -> DataFrame:
    """For each ``message`` that quotes: its ``parent``, the passages that are ``dropped`` and the number ``untraced``.

    The parent is the latest source on the outermost level. Blank quotes go along with the traced ones.
    """
    quotes = _match_whole_quotes(messages)
    untraced = quotes.where("source IS NULL AND NOT is_blank")
    if not untraced.isEmpty():
        in_parts = _match_partial_quotes(
            prefilter_by_keys(messages, untraced, ["conv_id"])
        ).where("source IS NOT NULL")
        quotes = union_by_name(
            [quotes, in_parts.join(untraced, ["message", "passage_no"], "left_semi")]
        )
    figures = [
        "max(struct(-level, source)) FILTER (WHERE source IS NOT NULL).source AS parent",
        "collect_set(passage_no) FILTER (WHERE source IS NOT NULL OR is_blank) AS settled",
        "count(is_blank) AS quotes",
    ]
    outcome = (
        "nvl2(parent, settled, NULL) AS dropped",
        "quotes - size(settled) AS untraced",
    )
    links = quotes.groupBy("message").agg(*map(expr, figures))
    return links.selectExpr("message.conv_id", "message", "parent", *outcome)


def _thread_small_conversations(messages: DataFrame, links: DataFrame) -> DataFrame:
    """Messages with their link, ``depth`` and ``position``, from sorting a conversation by the paths to them."""
    entry = struct("message", "role", "text")
    link = struct("message", "parent", "dropped", "untraced")
    rows = union_by_name(
        [
            messages.select("conv_id", entry.alias("entry")),
            links.select("conv_id", link.alias("link")),
        ]
    )
    gathered = (
        rows.repartition("conv_id")
        .groupBy("conv_id")
        .agg(
            *alias_columns(
                entries=sort_array(collect_set("entry")), links=collect_list("link")
            )
        )
    )
    aligned = gathered.selectExpr(
        "*", "entries.message AS keys", "links.message AS quoting"
    ).withColumn(
        "links",
        expr(
            "transform(keys, key -> get(links, int(array_position(quoting, key)) - 1))"
        ),
    )
    # A parent comes before its replies, so its path is known when theirs are made.
    paths = """aggregate(links, CAST(array() AS array<array<int>>), (paths, link) -> array_append(paths, array_append(
        coalesce(get(paths, int(array_position(keys, link.parent)) - 1), array()), size(paths))))"""
    walked = aligned.selectExpr(
        "conv_id",
        "entries",
        "links",
        f"posexplode(sort_array({paths})) AS (position, path)",
    )
    own = [f"{name}[element_at(path, -1)] AS {name}" for name in ("entries", "links")]
    placed = walked.selectExpr(
        "conv_id", *own, "size(path) - 1L AS depth", "bigint(position) AS position"
    )
    return placed.select(
        "conv_id",
        "entries.*",
        "links.parent",
        "links.dropped",
        "links.untraced",
        "depth",
        "position",
    )


def _build_euler_tour(tree: DataFrame) -> DataFrame:
    """The steps of a depth-first walk, which enters and leaves every message, each with the step ``before`` it."""

    def step(message: str, enters: bool) -> Column:
        return when(
            isnotnull(message),
            struct(col(message).alias("message"), lit(enters).alias("enters")),
        )

    children = union_by_name(
        [
            tree.select("message"),
            tree.selectExpr("parent AS message", "message AS child").dropna(),
        ]
    )
    last_children = children.groupBy("message").agg(F.max("child").alias("child"))
    before_entry = coalesce(step("elder", False), step("parent", True))
    before_exit = coalesce(step("child", False), step("message", True))
    entries = tree.select(
        *alias_columns(step=step("message", True), before=before_entry)
    )
    exits = last_children.select(
        *alias_columns(step=step("message", False), before=before_exit)
    )
    lengths = tree.groupBy("conv_id").agg((2 * count("*")).alias("length"))
    steps = entries.union(exits).withColumn("conv_id", col("step.message.conv_id"))
    return lookup_null_safe(steps, lengths, ["conv_id"], "inner").selectExpr(
        "step",
        "before",
        "length",
        "bigint(step.enters) AS entered",
        "if(step.enters, 1L, -1L) AS depth",
    )


def _compute_dfs_order(tree: DataFrame) -> DataFrame:
    """``position`` and ``depth`` of each message, by pointer jumping along the walk.

    Each pass doubles the stretch that a step has summed, and conversations drop out once they are covered. So no
    task ever holds a conversation, and a thread of any depth takes a logarithmic number of passes.
    """
    steps = stage(_build_euler_tour(tree), "reply-walk")
    finished = []
    reach = 1
    longest = steps.agg(F.max("length")).first()[0] or 0
    while reach < longest:
        finished.append(steps.where(col("length") <= reach))
        unfinished = steps.where(col("length") > reach)
        earlier = unfinished.select(
            col("step").alias("before"),
            struct("before", "entered", "depth").alias("far"),
        )
        jumped = lookup(unfinished, earlier, "before", "left").selectExpr(
            "step",
            "far.before",
            "length",
            "entered + zeroifnull(far.entered) AS entered",
            "depth + zeroifnull(far.depth) AS depth",
        )
        steps = stage(jumped, "reply-walk")
        reach = 2 * reach
    entries = union_by_name([*finished, steps]).where("step.enters")
    return entries.selectExpr(
        "step.message", "entered - 1 AS position", "depth - 1 AS depth"
    )


def _thread_large_conversations(messages: DataFrame, links: DataFrame) -> DataFrame:
    """Like ``_threads_in_arrays``, for conversations that no task should hold."""
    keys = messages.select("conv_id", "message").distinct()
    linked = stage(keys.join(links.drop("conv_id"), "message", "left"), "reply-links")
    siblings = ordered(linked, ["conv_id", "parent"], ["message"])
    if linked.where("parent IS NOT NULL").isEmpty():
        placed = siblings.with_preceding(position=running_sum(lit(1))).rows.withColumn(
            "depth", lit(0)
        )
    else:
        placed = linked.join(
            _compute_dfs_order(
                siblings.with_preceding(elder=running_max("message")).rows
            ),
            "message",
        )
    return messages.drop("conv_id").dropDuplicates(["message"]).join(placed, "message")


def _strip_dropped_passages() -> Column:
    """A message's text without its dropped passages and the lines that introduce them."""

    def own(passage: Column, number: Column) -> Column:
        shown = when(
            array_contains("dropped", number + 1), _strip_attribution(passage)
        ).otherwise(passage)
        return when(~array_contains("dropped", number), shown)

    rest = btrim(array_join(transform(_split_passages(), own), ""), lit(" \t\n"))
    return when(isnull("dropped"), col("text")).otherwise(rest)


def _build_threads(conversations: DataFrame, array_bytes: int) -> list[DataFrame]:
    """The rows of ``thread_messages``: those of usual conversations, which lie together, and any of large ones."""
    messages = _with_message_key(conversations)
    weight = F.sum(octet_length("text") + _MESSAGE_OVERHEAD_BYTES)
    kinds = messages.groupBy("conv_id").agg(
        *alias_columns(
            quotes=bool_or(_may_contain_quote()), is_large=weight > array_bytes
        )
    )
    notable = stage(kinds.where("quotes OR is_large"), "conversations")
    links = _build_reply_links(
        prefilter_by_keys(messages, notable.where("quotes"), ["conv_id"])
    )

    large = notable.where("is_large").select(xxhash64("conv_id").alias("large"))
    if large.isEmpty():
        placed = [_thread_small_conversations(messages, links)]
    else:
        large, is_large = broadcast_if_small(large), xxhash64("conv_id") == col("large")
        usual, others = (
            [rows.join(large, is_large, how) for rows in (messages, links)]
            for how in ("anti", "semi")
        )
        placed = [
            _thread_small_conversations(*usual),
            _thread_large_conversations(*others),
        ]
    columns = alias_columns(
        text=_strip_dropped_passages(),
        reply_to=col("parent.turn"),
        untraced=zeroifnull("untraced"),
    )
    return [
        rows.select("conv_id", "message.turn", "role", *columns, "depth", "position")
        for rows in placed
    ]


def thread_messages(
    conversations: DataFrame, array_bytes: int = MAX_ARRAY_BYTES
) -> DataFrame:
    """Link the messages (``conv_id``, ``turn``, ``role``, ``text``) of each conversation by their quotes.

    A quoted passage is traced to the earlier message of its conversation that was the first to write at least half of
    it. Returns the four columns, with the traced passages and their attribution lines gone from ``text``. Any other
    line that starts with ``>`` stays, and ``untraced`` counts such passages. It adds ``reply_to`` (a turn, or null if
    no quote was traced), ``depth`` in the reply tree, and ``position`` from 0 in an order in which every message is
    directly followed by its replies and theirs. Messages of the same standing keep the order of their turns.

    A null text becomes empty, as does one that is all quotes, and texts of any length are read in full. Rows with a
    null ``conv_id`` form one conversation. Repeated rows count once. Null turns come last, and tied turns are ordered
    by a hash of their content. Other columns are dropped, and an empty table gives no rows.
    """
    return union_by_name(_build_threads(conversations, array_bytes))


def format_conversations(
    threaded: DataFrame,
    part_messages: int = MESSAGES_PER_PART,
    template: str = MESSAGE_TEMPLATE,
) -> DataFrame:
    """Threaded messages as chat transcripts: ``conv_id``, ``part``, its ``turns``, their ``replies_to`` and ``text``.

    ``template`` takes a message's role, ``unknown`` for null, and its text. A conversation goes on in a further part
    after every ``part_messages`` messages, and ``untraced`` sums the quotes that stay in a part. Every row is one
    message, also a repeated one. Other columns are ignored, and an empty table gives no rows.
    """
    formatted = format_string(template, coalesce("role", lit("unknown")), "text").alias(
        "text"
    )
    messages = sort_array(
        collect_list(struct("position", "turn", "reply_to", formatted))
    ).alias("messages")
    parts = threaded.groupBy(
        "conv_id", expr(f"position div {part_messages}").alias("part")
    )
    return parts.agg(messages, F.sum("untraced").alias("untraced")).selectExpr(
        "conv_id",
        "part",
        "messages.turn AS turns",
        "messages.reply_to AS replies_to",
        "array_join(messages.text, '') AS text",
        "untraced",
    )


def build_transcripts(
    conversations: DataFrame,
    part_messages: int = MESSAGES_PER_PART,
    template: str = MESSAGE_TEMPLATE,
) -> DataFrame:
    """``thread_messages`` and then ``format_conversations``, with no second shuffle but for large conversations."""
    return union_by_name(
        format_conversations(rows, part_messages, template)
        for rows in _build_threads(conversations, MAX_ARRAY_BYTES)
    )
