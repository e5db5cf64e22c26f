"""Keep one copy of every line across a corpus, lines with a few typing edits included.

The work is one plan of DataFrame functions. Equal lines are found by two hashes.
For edited copies each distinct line is split into ``max_edits`` + 1 segments: two
lines within that many edits share at least one segment at nearly the same
place. Segments form an index by (group of lengths, segment number, content);
every line probes it with the substrings that could match. What meets is verified
by banded bit-parallel edit distance, with one bit per diagonal of the band.

Lines that share a frequent segment, such as a common beginning, are not all
paired. They are cut finer, and each enters the index with only those ``max_edits``
+ 1 of its segments that are rarest among them: edits cannot touch all of these.

Of equal lines the first stays: that of the smallest document id, and its first
place there. A line within ``max_edits`` of an earlier one goes everywhere; lines
are in the order of these first places.

Every step needs the documents' texts dealt by id, so all share one shuffle of them.

Defined results for odd input: white-space lines are never dropped; lines
shorter than ``min_chars`` are compared for equality only; a null text stays
null and an empty one empty; other columns are kept as they are, whatever their
names. Document ids must be unique; rows that repeat as a whole all stay, cleaned alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WHITE = " \t\r\f\v"
# Characters at both ends by which most different lines are told apart.
OUTER_CHARS = 48
# A segment that more lines than this have at one place does not pair them by itself.
FREQUENT = 100
# Frequent lines are cut into segments of at least this many characters.
FINE_CHARS = 5
# Letters whose numbers tell lines apart before their texts are fetched: frequent ones in many languages.
LETTERS = "etao"


def is_blank(line: Column) -> Column:
    return F.btrim(line, F.lit(WHITE)) == ""


def length_group(length: Column, max_edits: int) -> Column:
    """The least length of a line's group.

    Groups span an eighth to a quarter of it, so few lines border on another
    group, and more than ``max_edits``, so edits lead to the next group at most.
    """
    power = F.greatest(F.length(F.bin(length)) - 3, F.lit(max_edits.bit_length()))
    return length - length % F.call_function("shiftleft", F.lit(1), power)


def letter_counts(line: Column) -> Column:
    """30 bits that stand for a line's length and how often it has some frequent letters, and any others.

    Each number (modulo 10) has five bits, of which one changes from a number to
    the next. An edit changes two numbers by one at most, so two bits.
    """
    codes = F.lit([(31 >> (5 - n)) if n <= 5 else 31 ^ (31 >> (10 - n)) for n in range(10)])
    packed = F.lit(0).cast("bigint")
    letters = [F.length(line) - F.length(F.replace(line, F.lit(letter), F.lit(""))) for letter in LETTERS]
    numbers = [F.length(line), F.length(line) - sum(letters[1:], letters[0]), *letters]
    for k, n in enumerate(numbers):
        packed = packed.bitwiseOR(F.shiftleft(F.get(codes, n % 10).cast("bigint"), 5 * k))
    return packed


def counts_allow(a: Column, b: Column, max_edits: int) -> Column:
    """False only for the ``letter_counts`` of lines more than ``max_edits`` apart."""
    return F.bit_count(a.bitwiseXOR(b)) <= 2 * max_edits


def _grouped(lines: DataFrame, max_edits: int) -> DataFrame:
    """``lines`` with the group of their length, that of the shortest line within ``max_edits``, and their letter counts."""
    n = F.length("line")
    return lines.select("id", "pos", "line", length_group(n, max_edits).alias("own"),
                        length_group(F.greatest(n - max_edits, F.lit(0)), max_edits).alias("lower"),
                        letter_counts(F.col("line")).alias("letters"))


def segment_keys(lines: DataFrame, max_edits: int) -> DataFrame:
    """``id``, ``place``, ``key`` of lines (id in a struct, pos, line).

    ``place`` holds the letter counts above 32 bits with 2 ``pos`` + 1 for the index, 2 ``pos`` for other probes.

    Lines of one group are cut at the same places, the first segments counted from
    the start and the last ones from the end. Of two lines within ``max_edits``,
    some segment i is intact with i edits before it and at most the edits that are
    left after it, so from its own side it has moved by at most the smaller number.
    Within a group lines find each other both ways, so each looks ahead only. The
    longer of two lines of neighbouring groups looks both ways in the group below.
    What has not moved is also the line's own entry in the index.
    """
    parts = max_edits + 1
    reach = [min(i, max_edits - i) for i in range(parts)]
    moves = [(i, shift, False) for i in range(parts) for shift in range(reach[i] + 1)]
    moves += [(i, shift, True) for i in range(parts) for shift in range(-reach[i], reach[i] + 1)]
    # One short expression for all keys: a long list of them would be too large to compile.
    every = F.array(*(F.struct(F.lit(i).alias("i"), F.lit(s).alias("shift"), F.lit(b).alias("below")) for i, s, b in moves))
    moved = _grouped(lines, max_edits).select("*", F.inline(every)).where("not below or lower < own")
    group = F.when(F.col("below"), F.col("lower")).otherwise(F.col("own"))
    begin, end = (F.call_function("div", group * at, F.lit(parts)).cast("int") for at in (F.col("i"), F.col("i") + 1))
    from_end = F.when(F.col("i") * 2 > max_edits, F.length("line") - group).otherwise(0)
    key = F.xxhash64(group, "i", F.substr("line", begin + from_end + F.col("shift") + 1, end - begin))
    own_entry = (~F.col("below") & (F.col("shift") == 0)).cast("int")
    place = F.shiftleft("letters", 32).bitwiseOR((F.col("pos") * 2 + own_entry).cast("bigint"))
    # Plain columns are half the size of nested ones in the shuffle, by far the largest after that of the texts.
    return moved.select("id.id", place.alias("place"), key.alias("key"))


def _fine_keys(lines: DataFrame, max_edits: int, moves: int) -> DataFrame:
    """(id, pos, letters, key) of the fine segments of lines (id, pos, line, letters, group), each looked up ``moves`` characters to both sides."""
    parts = F.least(F.greatest(F.call_function("div", "group", F.lit(FINE_CHARS)).cast("int"), F.lit(max_edits + 1)), F.lit(4 * max_edits + 4))
    places = 2 * moves + 1
    moved = lines.select("*", parts.alias("parts"), F.explode(F.sequence(F.lit(0), parts * places - 1)).alias("at"))
    i, shift = F.floor(F.col("at") / places).cast("int"), F.col("at") % places - moves
    begin, end = (F.call_function("div", F.col("group") * k, F.col("parts")).cast("int") for k in (i, i + 1))
    key = F.xxhash64("group", i, F.substr("line", begin + shift + 1, end - begin))
    return moved.where(begin + shift >= 0).select("id", "pos", "letters", key.alias("key"))


def rare_segment_pairs(lines: DataFrame, max_edits: int) -> DataFrame:
    """Pairs (x, y) of places whose lines (id, pos, line) share one of the rarest fine segments of x.

    Any ``max_edits`` + 1 segments of x hold one that the edits leave intact, so
    each line can pick its own; y looks for all segments, wherever the edits may
    have moved them. The longer of two lines of neighbouring groups finds the other.
    """
    sized = _grouped(lines, max_edits)
    own = _fine_keys(sized.withColumn("group", F.col("own")), max_edits, 0)
    counts = own.groupBy("key").agg(F.count(F.lit(1)).alias("n"))
    ranked = own.join(counts, "key").groupBy("id", "pos", "letters").agg(F.sort_array(F.collect_list(F.struct("n", "key"))).alias("segments"))
    index = ranked.select(F.struct("id", "pos").alias("x"), F.col("letters").alias("letters_x"), F.explode(F.slice("segments", 1, max_edits + 1)["key"]).alias("key"))
    groups = F.array_distinct(F.array("own", "lower"))
    probes = _fine_keys(sized.select("id", "pos", "line", "letters", F.explode(groups).alias("group")), max_edits, max_edits)
    # Spark takes the probes to be as small as the lines they come from, and would broadcast them.
    found = index.join(probes.select(F.struct("id", "pos").alias("y"), F.col("letters").alias("letters_y"), "key").hint("merge"), "key")
    return found.where((F.col("x") != F.col("y")) & counts_allow(F.col("letters_x"), F.col("letters_y"), max_edits)).select("x", "y")


def shared_length(a: Column, b: Column, from_end: bool) -> Column:
    """Characters that two strings share at the start or end, found by comparing halving parts."""
    shorter = F.least(F.length(a), F.length(b))
    powers = F.sequence(F.ceil(F.log2(shorter + 1)).cast("int"), F.lit(0), F.lit(-1))

    def extend(found: Column, power: Column) -> Column:
        size = F.pow(F.lit(2), power).cast("int")
        place = -(found + size) if from_end else found + 1
        equal = F.substr(a, place, size) == F.substr(b, place, size)
        return F.when((found + size <= shorter) & equal, found + size).otherwise(found)

    return F.aggregate(powers, F.lit(0), extend)


def few_parts_changed(a: Column, b: Column, max_edits: int) -> Column:
    """False only for strings more than ``max_edits`` apart: too many parts of ``a`` are not in ``b``, nearly in place."""
    parts = 4 * max_edits + 4
    changed = F.lit(0)
    for i in range(parts):
        begin, end = (F.call_function("div", F.length(a) * k, F.lit(parts)).cast("int") for k in (i, i + 1))
        first = F.greatest(begin - max_edits, F.lit(0))
        around = F.substr(b, first + 1, end + max_edits - first)
        changed = changed + F.when(F.contains(around, F.substr(a, begin + 1, end - begin)), 0).otherwise(1)
    return changed <= max_edits


def within_edits(a: Column, b: Column, max_edits: int) -> Column:
    """Whether the edit distance of two strings is at most ``max_edits`` (1 to 15).

    Most lines that are not near are told apart by their first and last
    characters: parts of equal length are at most twice as many edits apart as the
    whole. Copies with edits all over differ in too many of their parts. Of the others, what both share at the start and end is cut first. If one
    character or less is left of each, one edit is enough; if more is left, both
    ends of it differ and at least two are needed. Only then are the rests compared
    in full.
    """
    part = F.lit(OUTER_CHARS)
    alike = [F.levenshtein(cut(a), cut(b), 2 * max_edits) >= 0 for cut in (lambda x: F.left(x, part), lambda x: F.right(x, part))]

    def compare(start: Column) -> Column:
        x, y = F.substr(a, start + 1), F.substr(b, start + 1)
        return F.get(F.transform(F.array(shared_length(x, y, True)), lambda end: decide(x, y, end)), F.lit(0))

    def decide(x: Column, y: Column, end: Column) -> Column:
        rest_x, rest_y = F.length(x) - end, F.length(y) - end
        simple = F.when(F.greatest(rest_x, rest_y) <= 1, True)
        if max_edits == 1:
            return simple.otherwise(False)
        one = F.lit(1)
        return simple.otherwise(banded_distance_within(F.substr(x, one, rest_x), F.substr(y, one, rest_y), max_edits))

    # A list of one element names a value, so that it is computed once.
    found = F.get(F.transform(F.array(shared_length(a, b, False)), compare), F.lit(0))
    return F.when(F.abs(F.length(a) - F.length(b)) > max_edits, False).when(alike[0] & alike[1] & few_parts_changed(a, b, max_edits), found).otherwise(False)


def banded_distance_within(a: Column, b: Column, max_edits: int) -> Column:
    """Whether the edit distance is at most ``max_edits``, bit-parallel for all diagonals of the band.

    Column j of the distance matrix is held as differences between neighbours in
    a band of 2 ``max_edits`` + 1 rows around the diagonal, one bit each. Along
    the diagonal that ends in the last cell the distance grows by one wherever
    the diagonal bit is not set.
    """
    k = max_edits
    band = (1 << (2 * k + 1)) - 1
    apart = F.length(a) - F.length(b)

    def matches(p: Column, c: Column, j: Column) -> Column:
        bits = None
        for d in range(2 * k + 1):
            bit = F.when(F.get(p, F.greatest(j + d - k, F.lit(-1))).eqNullSafe(c), F.lit(1 << d)).otherwise(F.lit(0))
            bits = bit if bits is None else bits.bitwiseOR(bit)
        return bits

    def inverse(x: Column) -> Column:
        return x.bitwiseXOR(F.lit(band))

    def step(state: Column, equal: Column) -> Column:
        up, down = state["up"], state["down"]
        diagonal = (
            (equal.bitwiseAND(up) + up).bitwiseXOR(up).bitwiseOR(equal).bitwiseOR(down).bitwiseAND(F.lit(band))
        )

        def after(d: Column) -> Column:
            right = down.bitwiseOR(inverse(d.bitwiseOR(up)))
            shifted = F.shiftright(d, 1)
            return F.struct(
                d.bitwiseAND(up).bitwiseOR(inverse(shifted.bitwiseOR(right))).alias("up"),
                shifted.bitwiseAND(right).alias("down"),
                (state["edits"] + 1 - F.getbit(d, state["at"]).cast("int")).alias("edits"),
                state["at"].alias("at"),
            )

        # A list of one element names the diagonal bits, so they are computed once.
        return F.get(F.transform(F.array(diagonal), after), F.lit(0))

    start = F.struct(
        F.lit(band & ~((1 << k) - 1)).alias("up"), F.lit(0).alias("down"),
        F.greatest(apart, F.lit(0)).alias("edits"), F.greatest(F.least(apart + k, F.lit(2 * k)), F.lit(0)).alias("at"),
    )

    def edits(p: Column) -> Column:
        return F.aggregate(F.transform(F.split(b, ""), lambda c, j: matches(p, c, j)), start, step, lambda s: s["edits"])

    # Named likewise, so that the letters are split once and not for every one of them.
    distance = F.get(F.transform(F.array(F.split(a, "")), edits), F.lit(0))
    return F.when(F.abs(apart) > k, False).when(F.length(b) == 0, True).otherwise(distance <= k)


def distinct_lines(text: Column | str) -> Column:
    """A text's lines without later copies. A blank line gets its number as a second line, so that it equals no other."""
    marked = F.transform(
        F.split(text, "\n"), lambda l, i: F.when(is_blank(l), F.concat(l, F.lit("\n"), i.cast("string"))).otherwise(l)
    )
    return F.array_distinct(marked)


def _lines(texts: DataFrame) -> DataFrame:
    """(id, pos, line) for the distinct lines of texts that are not blank.

    The outer form keeps the plan below it the same in every use, which lets Spark shuffle the texts once.
    """
    every = texts.select("*", F.posexplode_outer(distinct_lines("text")).alias("pos", "line"))
    return every.where("line is not null and instr(line, '\n') = 0")


def _by_document(lines: DataFrame, name: str) -> DataFrame:
    """The places of lines (id, pos) in each document, at most as many as it has lines."""
    return lines.groupBy("id").agg(F.collect_list("pos").alias(name))


def copied_lines(texts: DataFrame) -> DataFrame:
    """(id, pos) of every line that an earlier document has too."""
    # The second hash starts from another seed, so that both never fail together.
    places = _lines(texts).select("id.id", "pos", F.xxhash64("line").alias("one"), F.xxhash64(F.lit(1), "line").alias("two"))
    repeated = places.groupBy("one", "two").agg(F.min(F.struct("id"))["id"].alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    return places.join(repeated, ["one", "two"]).where("not id <=> first").select(F.struct("id").alias("id"), "pos")


def _lines_at(texts: DataFrame, places: DataFrame) -> DataFrame:
    """(id, pos, line) of the lines at the given places (id, pos)."""
    wanted = _lines(texts.join(_by_document(places, "wanted"), "id", "left").where("wanted is not null"))
    return wanted.where(F.array_contains("wanted", F.col("pos"))).select("id", "pos", "line")


def near_lines(texts: DataFrame, copies: DataFrame, max_edits: int, min_chars: int, frequent: int = FREQUENT) -> DataFrame:
    """(id, pos) of every line that is within ``max_edits`` of an earlier one, first places only."""
    new = _lines(texts.join(copies, "id", "left")).where(~F.coalesce(F.array_contains("copies", F.col("pos")), F.lit(False)))
    long = new.where(F.length("line") >= min_chars).select("id", "pos", "line")
    keys = segment_keys(long, max_edits)
    same = Window.partitionBy("key")
    entries = F.sum(F.col("place").bitwiseAND(F.lit(1))).over(same)
    counted = keys.select("*", entries.alias("entries"), F.count(F.lit(1)).over(same).alias("n")).where("n > 1 and entries > 0").drop("n")
    # Few keys are shared. They are dealt anew, so that their three uses do not each sort all keys.
    shared = counted.repartition("key", "entries")
    probes, index = shared.toDF("id_y", "place_y", "key", "entries"), shared.toDF("id_x", "place_x", "key", "entries")
    # Whether x is an entry of the index under a rare key, put so that it needs both sides: then all uses read one shuffle.
    entry = F.greatest(F.col("place_x").bitwiseAND(F.lit(1)), F.col("place_y").bitwiseAND(F.lit(1)) - 1)

    def pos(place: str) -> Column:
        return F.shiftright(F.col(place).bitwiseAND(F.lit(0xFFFFFFFF)), 1).cast("int")

    x, y = (F.struct(F.struct(F.col(f"id_{c}").alias("id")).alias("id"), pos(f"place_{c}").alias("pos")) for c in "xy")
    letters = (F.shiftright(f"place_{c}", 32) for c in "xy")
    found = (
        probes.join(index, ["key", "entries"])
        .where((F.when(F.col("entries") <= frequent, entry) == 1) & counts_allow(*letters, max_edits) & (x != y))
        .select(x.alias("x"), y.alias("y"))
    )
    # Grouped before it is filtered, which lets this use read the same shuffle too.
    most = shared.groupBy("id", pos("place").alias("pos")).agg(F.max("entries").alias("entries"))
    crowded = most.where(F.col("entries") > frequent).select(F.struct(F.col("id").alias("id")).alias("id"), "pos")
    found = found.unionByName(rare_segment_pairs(_lines_at(texts, crowded), max_edits))
    pairs = found.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct()
    ends = pairs.select(F.explode(F.array("a", "b")).alias("place")).distinct().select("place.*")
    wanted = _lines_at(texts, ends).select(F.struct("id", "pos").alias("place"), "line")
    return (
        pairs.join(wanted.select(F.col("place").alias("a"), F.col("line").alias("line_a")), "a")
        .join(wanted.select(F.col("place").alias("b"), F.col("line").alias("line_b")), "b")
        .where(within_edits(F.col("line_a"), F.col("line_b"), max_edits))
        .select("b.*").distinct()
    )


def dedup_lines(
    docs: DataFrame, key: str = "doc_id", text: str = "text", max_edits: int = 4, min_chars: int = 40,
    frequent: int = FREQUENT,
) -> DataFrame:
    """``docs`` with repeated lines cut from ``text``, all other columns unchanged.

    ``frequent`` changes how near lines are found, not which.
    """
    # An id in a struct is never null, which spares the plans filters that would set them apart.
    name = F.struct(docs[key].alias("id")).alias("id")
    texts = docs.select(name, docs[text].alias("text"))
    copies = _by_document(copied_lines(texts), "copies")
    near = _by_document(near_lines(texts, copies, max_edits, min_chars, frequent), "near")
    no_place = F.array().cast("array<int>")
    dropped = F.concat(F.coalesce("copies", no_place), F.coalesce("near", no_place))
    kept = F.filter(distinct_lines("text"), lambda l, i: ~F.array_contains("dropped", i))
    cleaned = F.array_join(F.transform(kept, lambda l: F.substring_index(l, "\n", 1)), "\n")
    cut = (
        texts.join(copies, "id", "left").join(near, "id", "left")
        .select("id", "text", dropped.alias("dropped")).select("id", cleaned.alias("text"))
    )
    others = [c for c in docs.columns if c != text]
    row = F.struct(*(docs[f"`{c}`"] for c in others)).alias("row")
    # Repeated rows have one id; each meets one row only.
    joined = cut.join(docs.select(name, row).dropDuplicates(["id"]), "id")
    return joined.select(*(F.col("text").alias(c) if c == text else F.col("row").getField(c).alias(c) for c in docs.columns))
