"""Table schemas and the code tables of the chess data model."""

from __future__ import annotations

from pyspark.sql import types as T

# Raw export, one row per landed CSV line.
GAME_RECORDS = T.StructType(
    [
        T.StructField("Event", T.StringType()),
        T.StructField("White", T.StringType()),
        T.StructField("Black", T.StringType()),
        T.StructField("Result", T.StringType()),
        T.StructField("UTCDate", T.StringType()),
        T.StructField("UTCTime", T.StringType()),
        T.StructField("WhiteElo", T.IntegerType()),
        T.StructField("BlackElo", T.IntegerType()),
        T.StructField("WhiteRatingDiff", T.IntegerType()),
        T.StructField("BlackRatingDiff", T.IntegerType()),
        T.StructField("ECO", T.StringType()),
        T.StructField("Opening", T.StringType()),
        T.StructField("TimeControl", T.StringType()),
        T.StructField("Termination", T.StringType()),
        T.StructField("AN", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("ingested_at", T.TimestampType()),
        T.StructField("source_line", T.LongType()),
    ]
)

# The columns of the raw export that are game content; the rest describe the landing.
LANDING_COLUMNS = ("source_file", "source_line", "ingested_at")
GAME_CONTENT_COLUMNS = tuple(f.name for f in GAME_RECORDS.fields if f.name not in LANDING_COLUMNS)

# The six raw columns the load job reads, all as strings.
LOAD_COLUMNS = ("Event", "Result", "UTCDate", "Opening", "Termination", "AN")

CHESS_GAMES = T.StructType(
    [
        T.StructField("game_id", T.LongType()),
        T.StructField("event", T.StringType()),
        T.StructField("result", T.StringType()),
        T.StructField("utcdate", T.DateType()),
        T.StructField("opening", T.StringType()),
        T.StructField("termination", T.StringType()),
        T.StructField("tournament", T.BooleanType()),
    ]
)

CHESS_MOVES = T.StructType(
    [
        T.StructField("move_id", T.LongType()),
        T.StructField("game_id", T.LongType()),
        T.StructField("move_num", T.ShortType()),
        T.StructField("player", T.ByteType()),
        T.StructField("move", T.StringType()),
        T.StructField("castling", T.ByteType()),
        T.StructField("piece_name", T.ByteType()),
        T.StructField("capture", T.BooleanType()),
        T.StructField("pawn_promotion", T.ByteType()),
        T.StructField("position", T.ByteType()),
    ]
)

GAME_COLUMNS = tuple(CHESS_GAMES.fieldNames())
MOVE_COLUMNS = tuple(CHESS_MOVES.fieldNames())

# Code tables.
WHITE, BLACK = 1, 2
CASTLING_NONE, CASTLING_KINGSIDE, CASTLING_QUEENSIDE = 0, 1, 2
KING, QUEEN, ROOK, BISHOP, KNIGHT, PAWN = 1, 2, 3, 4, 5, 6
POSITION_NONE, POSITION_CHECK, POSITION_MATE = 0, 1, 2
RESULTS = ("1-0", "0-1", "1/2-1/2")
EVENT_CLASSES = ("Classical", "Blitz", "Bullet")

# Raw event labels and the speed class each maps to; the padding is part of the label.
# Any other label maps to NULL.
EVENT_MAP = {
    " Classical ": "Classical",
    " Blitz ": "Blitz",
    " Blitz tournament ": "Blitz",
    " Correspondence ": "Classical",
    " Classical tournament ": "Classical",
    " Bullet tournament ": "Bullet",
    " Bullet ": "Bullet",
    "Blitz tournament ": "Blitz",
    "Bullet ": "Bullet",
    "Classical ": "Classical",
    "Blitz ": "Blitz",
}
