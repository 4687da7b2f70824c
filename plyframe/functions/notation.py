"""Column expressions over algebraic-notation move tokens and movetext.

Every function takes and returns a ``Column`` built from Spark's own functions, so the
work stays inside whole-stage code generation. No board is simulated: the features read
only the token text, and the first matching rule wins.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from plyframe import schemas as S

# Movetext cleaning: move numbers ("12. ") and the result marker at the end.
MOVETEXT_NOISE = r"[0-9]+\. | 1-0| 0-1| 1/2-1/2| \*"

# A well-formed move: optional piece, optional disambiguation, optional capture, target
# square, optional promotion; or castling; then an optional check or mate mark.
VALID_MOVE = r"^(?:[KQRBN]?[a-h]?[1-8]?x?[a-h][1-8](?:=[QRBN])?|O-O(?:-O)?)[+#]?\z"

# The parts of a non-castling move: piece, capture, promotion, check or mate.
MOVE_PARTS = r"^([KQRBN]?)[a-h]?[1-8]?([a-h]?x)?[a-h][1-8](=[QRBN])?([+#])?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_movetext(an: Column | str) -> Column:
    """Remove move numbers and the result marker, leaving space-separated tokens."""
    return F.regexp_replace(_col(an), MOVETEXT_NOISE, "")


def tokens(an: Column | str) -> Column:
    """Clean movetext split on single spaces; empty tokens are kept."""
    return F.split(clean_movetext(an), " ", -1)


def castling(move: Column | str) -> Column:
    """0 none, 1 kingside, 2 queenside; only the exact castling forms count."""
    m = _col(move)
    return (
        F.when(m.isin("O-O", "O-O+", "O-O#"), F.lit(S.CASTLING_KINGSIDE))
        .when(m.isin("O-O-O", "O-O-O+", "O-O-O#"), F.lit(S.CASTLING_QUEENSIDE))
        .otherwise(F.lit(S.CASTLING_NONE))
        .cast("tinyint")
    )


def piece_name(move: Column | str) -> Column:
    """Piece code by the token's first letters; castling is a king move, anything else a pawn."""
    m = _col(move)
    return (
        F.when(m.startswith("O-O"), F.lit(S.KING))
        .when(m.startswith("K"), F.lit(S.KING))
        .when(m.startswith("Q"), F.lit(S.QUEEN))
        .when(m.startswith("R"), F.lit(S.ROOK))
        .when(m.startswith("B"), F.lit(S.BISHOP))
        .when(m.startswith("N"), F.lit(S.KNIGHT))
        .otherwise(F.lit(S.PAWN))
        .cast("tinyint")
    )


def capture(move: Column | str) -> Column:
    """True when the token contains 'x'; never NULL."""
    return F.coalesce(_col(move).contains("x"), F.lit(False))


def pawn_promotion(move: Column | str) -> Column:
    """0 none, else the code of the promoted piece."""
    m = _col(move)
    return (
        F.when(m.contains("=Q"), F.lit(S.QUEEN))
        .when(m.contains("=R"), F.lit(S.ROOK))
        .when(m.contains("=B"), F.lit(S.BISHOP))
        .when(m.contains("=N"), F.lit(S.KNIGHT))
        .otherwise(F.lit(0))
        .cast("tinyint")
    )


def position(move: Column | str) -> Column:
    """0 none, 1 check (trailing '+'), 2 checkmate (trailing '#')."""
    m = _col(move)
    return (
        F.when(m.endswith("+"), F.lit(S.POSITION_CHECK))
        .when(m.endswith("#"), F.lit(S.POSITION_MATE))
        .otherwise(F.lit(S.POSITION_NONE))
        .cast("tinyint")
    )


def move_features(move: Column | str) -> list[Column]:
    """The five classified columns of a moves row, named as in the moves table."""
    return [
        castling(move).alias("castling"),
        piece_name(move).alias("piece_name"),
        capture(move).alias("capture"),
        pawn_promotion(move).alias("pawn_promotion"),
        position(move).alias("position"),
    ]


def is_well_formed(move: Column | str) -> Column:
    """True when the whole token is well-formed notation or castling; NULL counts as false."""
    return F.coalesce(_col(move).rlike(VALID_MOVE), F.lit(False))


def move_parts(move: Column | str) -> Column:
    """Struct of (piece, capture, promotion, suffix), NULL unless the whole token matches.

    ``piece`` is the empty string for a pawn move; absent optional parts are NULL.
    """
    m = _col(move)

    def part(i: int) -> Column:
        return F.nullif(F.regexp_extract(m, MOVE_PARTS, i), F.lit(""))

    return F.when(
        m.rlike(MOVE_PARTS),
        F.struct(
            F.regexp_extract(m, MOVE_PARTS, 1).alias("piece"),
            part(2).alias("capture"),
            part(3).alias("promotion"),
            part(4).alias("suffix"),
        ),
    )


def strip_king_marks(move: Column | str) -> Column:
    """King moves lose every '+' and '#'; other tokens (castling included) are unchanged."""
    m = _col(move)
    return F.when(m.startswith("K"), F.translate(m, "+#", "")).otherwise(m)
