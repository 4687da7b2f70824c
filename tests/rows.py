"""Small raw-export rows built by the tests. All games, accounts and files are made up."""

from __future__ import annotations

import datetime as dt

from plyframe import schemas as S

LONG_AN = "1. Nf3 Nf6 2. Ng1 Ng8 " * 30 + "1/2-1/2"

# (Event, Note, Result, UTCDate, Opening, Termination, AN); the note names the case.
GOLDEN = [
    (" Blitz ", "game 0", "1-0", "2016.07.01", "Open Game", "Normal", "1. e4 e5 2. Nf3 d6 3. Bc4 Bg4 4. Nc3 g6 5. Nxe5 Bxd1 6. Bxf7+ Ke7 7. Nd5# 1-0"),
    (" Blitz ", "drop short", "1-0", "2016.07.01", "Open Game", "Normal", "1. e4 e5 2. Bc4 Nc6 3. Qh5 Nf6 4. Qxf7# 1-0"),
    ("Blitz tournament ", "game 1", "0-1", "2016.07.02", "Open Game", "Normal", "1. e4 e5 2. Nf3 Nc6 3. Bc4 Nd4 4. Nxe5 Qg5 5. Nxf7 Qxg2 6. Rf1 Qxe4+ 7. Be2 Nf3# 0-1"),
    (" Classical ", "game 2", "1/2-1/2", "2016.07.02", "Open Game", "Normal", "1. e4 e5 2. Nf3 Nc6 3. Bc4 Bc5 4. d3 Nf6 5. O-O O-O 6. h3 h6 1/2-1/2"),
    (" Bullet ", "drop result", "*", "2016.07.03", "Open Game", "Normal", "1. e4 e5 2. Nf3 Nc6 3. Bc4 Bc5 4. d3 Nf6 5. c3 d6 6. h3 h6 *"),
    (" Correspondence ", "game 3", "0-1", "2016.07.03", "Queen's Gambit, Albin", "Normal", "1. d4 d5 2. c4 e5 3. dxe5 d4 4. e3 Bb4+ 5. Bd2 dxe3 6. Bxb4 exf2+ 7. Ke2 fxg1=N+ 8. Rxg1 Bg4+ 0-1"),
    (" Classical ", "drop long", "1/2-1/2", "2016.07.04", "Queen's Gambit, Albin", "Normal", LONG_AN),
    (" Classical tournament ", "game 4", "1-0", "2016.07.04", "Closed Game", "Normal", "1. d4 e6 2. Nf3 f5 3. Nc3 Nf6 4. Bg5 Be7 5. Bxf6 Bxf6 6. e4 fxe4 7. Nxe4 b6 8. Ne5 O-O 9. Bd3 Bb7 10. Qh5 Qe7 11. Qxh7+ Kxh7 12. Nxf6+ Kh6 13. Neg4+ Kg5 14. h4+ Kf4 15. g3+ Kf3 16. Be2+ Kg2 17. Rh2+ Kg1 18. Kd2# 1-0"),
    ("Classical ", "game 5", "1-0", "2016.07.05", "Open Game", "Normal", "1. e4 e5 2. Nf3 d6 3. d4 Bg4 4. dxe5 Bxf3 5. Qxf3 dxe5 6. Bc4 Nf6 7. Qb3 Qe7 8. Nc3 c6 9. Bg5 b5 10. Nxb5 cxb5 11. Bxb5+ Nbd7 12. O-O-O Rd8 13. Rxd7 Rxd7 14. Rd1 Qe6 15. Bxd7+ Nxd7 16. Qb8+ Nxb8 17. Rd8# 1-0"),
    (" Bullet tournament ", "game 6", "1-0", "2016.07.05", "Open Game", "Time forfeit", "1. e4 e5 2. d4 exd4 3. c3 dxc3 4. Bc4 cxb2 5. Bxb2 Nf6 6. Nc3 d6 1-0"),
    ("Bullet ", "game 7", "0-1", "2016.07.06", "Closed Game", "Normal", "1. d4 e5 2. dxe5 d6 3. exd6 Bxd6 4. Nf3 Nc6 5. e3 Bg4 0-1"),
    ("Bullet tournament ", "game 8", "1-0", "2016.07.06", "Open Game", "Normal", "1. e4 e5 2. Nf3 Nf6 3. Nc3 Bb4 4. Bc4 O-O 5. O-O d6 1-0"),
    (" Blitz ", "drop abandoned", "1-0", "2016.07.07", "Open Game", "Abandoned", "1. e4 e5 2. Nf3 Nc6 3. Bc4 Bc5 4. d3 Nf6 5. c3 d6 6. h3 1-0"),
    (" Blitz ", "drop infraction", "0-1", "2016.07.07", "Open Game", "Rules infraction", "1. e4 e5 2. Nf3 Nc6 3. Bc4 Bc5 4. d3 Nf6 5. c3 d6 6. h3 0-1"),
    (" Blitz ", "drop eval", "1-0", "2016.07.08", "Rare Line", "Normal", "1. b3 { [%eval -0.1] } 1... e5 { [%eval 0.0] } 2. Bb2 { [%eval 0.0] } 1-0"),
    (" Blitz ", "drop rare", "1-0", "2016.07.08", "Rare Line", "Normal", "1. b3 e5 2. Bb2 Nc6 3. e3 Nf6 4. Bb5 d6 5. Ne2 Bd7 6. O-O 1-0"),
]

T0 = dt.datetime(2016, 7, 9, 12, 0, 0)


def raw_row(event, result, date, opening, termination, an, line, file="landing/2016-07-09/part.csv",
            white="acct_a", black="acct_b", ingested=T0, time="12:00:00", white_elo=1500, black_elo=1500):
    return {
        "Event": event, "White": white, "Black": black, "Result": result, "UTCDate": date, "UTCTime": time,
        "WhiteElo": white_elo, "BlackElo": black_elo, "WhiteRatingDiff": None, "BlackRatingDiff": None,
        "ECO": "C20", "Opening": opening, "TimeControl": "180+0", "Termination": termination, "AN": an,
        "source_file": file, "ingested_at": ingested, "source_line": line,
    }


def golden_raw(spark):
    rows = [raw_row(e, r, d, o, t, an, line=i + 2) for i, (e, _, r, d, o, t, an) in enumerate(GOLDEN)]
    return spark.createDataFrame(rows, S.GAME_RECORDS)
