"""Hand-typed titles against a comparison with every catalog title."""

from random import Random

from reelwise import schemas
from reelwise.plans.typed_titles import match_typed_titles, near_titles


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_no_near_title_is_missed(spark):
    # made-up titles over few letters, so that many are near each other; some are long
    random = Random(11)
    titles = ["".join(random.choices("abé ", k=random.randrange(0, 34))) for _ in range(150)]
    titles += ["".join(random.choices("abcdefgh", k=n)) for n in (9, 10, 19, 20, 120, 260)]
    movies = [(n, title if n % 9 else f" {title.upper()} ", None) for n, title in enumerate(titles)]
    typed = [None, "", "  "]
    for title in titles * 2:
        letters = list(title)
        for _ in range(random.randrange(0, 2 + len(title) // 10)):
            at = random.randrange(len(letters) + 1)
            letters[at:at + random.randrange(2)] = random.choice(["", "x", "é"])
        typed.append("".join(letters))
    found = match_typed_titles(spark.createDataFrame(list(enumerate(typed)), schemas.TITLE_ENTRIES),
                               spark.createDataFrame(movies, schemas.MOVIE_CATALOG)).collect()
    assert len(found) == len(typed)
    known = [(n, title.strip(" ").lower()) for n, title, _ in movies if title.strip(" ")]
    for row in found:
        text = (row.typed_title or "").strip(" ").lower()
        near = [(distance(text, key), n) for n, key in known
                if text and abs(len(text) - len(key)) <= max(len(text), len(key)) // 10]
        sizes = dict(known)
        near = [(d, n) for d, n in near if d <= max(len(text), len(sizes[n])) // 10]
        expected = min(near, default=(None, None))
        assert (row.distance, row.movie_id) == expected, row


def test_only_titles_of_like_characters_are_compared_in_full(spark, capsys):
    # made-up titles; "H" and "o" are of one kind, and one title holds a character beyond 16 bits
    typed = ["silver harbor 7", "silver h\U0001f3acrbor", "midnight garden"]
    known = ["silver harbor 1", "silver harbor", "midnight kitchen", "midnight gHrden"]
    near = near_titles(spark.createDataFrame([(t,) for t in typed], "typed string"),
                       spark.createDataFrame([(k,) for k in known], "known string"))
    near.explain()
    join = next(line for line in capsys.readouterr().out.splitlines()
                if "Join" in line and "levenshtein" in line)
    assert 0 < join.index("bit_count") < join.index("levenshtein")
    assert sorted(map(tuple, near.collect())) == [
        ("midnight garden", "midnight gHrden", 1), ("silver harbor 7", "silver harbor 1", 1),
        ("silver h\U0001f3acrbor", "silver harbor", 1)]
