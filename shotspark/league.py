"""Domain constants for league data: shot types, context labels, statistics and display headers."""

from typing import NamedTuple

REGULAR_SEASON = "Reg Season"
PLAYOFFS = "Playoffs"
UNKNOWN_SEASON = "Unknown"

# File name substrings that identify the season type. The first match wins.
SEASON_TYPE_MARKERS = {"_reg_": REGULAR_SEASON, "_po_": PLAYOFFS}

SEASON = ("year", "season_type")

MAKE = "Make"
MISS = "Miss"
RESULTS = (MISS, MAKE)


class ShotType(NamedTuple):
    """A shot type and the raw columns that count its makes and attempts."""

    code: int
    label: str
    makes: str
    attempts: str
    points: int


SHORT_TWO = ShotType(1, "Under 10 ft 2 Pt", "u10_ft_fg2m", "u10_ft_fg2a", 2)
LONG_TWO = ShotType(2, "Over 10 ft 2 Pt", "o10_ft_fg2m", "o10_ft_fg2a", 2)
THREE = ShotType(3, "3 Pt", "fg3m", "fg3a", 3)
SHOT_TYPES = (SHORT_TWO, LONG_TWO, THREE)

ID_COLUMNS = ("team_id", "opponent_team_id", "player_id", "game_id", "period")
COUNT_COLUMNS = tuple(
    name for shot_type in SHOT_TYPES for name in (shot_type.makes, shot_type.attempts)
)
SHOT_KEY = ("row_id", "attempt_type", "result", "shot_no")

# Maps the tracking feed's context labels to numeric values in feet, seconds or dribbles.
LABEL_VALUES = {
    "close_def_dist": {
        "0-2 Feet - Very Tight": 1.0,
        "2-4 Feet - Tight": 3.0,
        "4-6 Feet - Open": 5.0,
        "6+ Feet - Wide Open": 7.0,
    },
    "shot_clock": {
        "4-0 Very Late": 2.0,
        "7-4 Late": 5.5,
        "15-7 Average": 11.0,
        "18-15 Early": 16.5,
        "22-18 Very Early": 20.0,
        "24-22": 23.0,
    },
    "touch_time": {
        "Touch < 2 Seconds": 2.0,
        "Touch 2-6 Seconds": 4.0,
        "Touch 6+ Seconds": 6.0,
    },
    "dribble_range": {
        "0 Dribbles": 0.0,
        "1 Dribble": 1.0,
        "2 Dribbles": 2.0,
        "3-6 Dribbles": 4.5,
        "7+ Dribbles": 7.0,
    },
}
LABEL_COLUMNS = tuple(LABEL_VALUES)

# Listed positions. Any value other than the first four, such as 'C-PF', is treated as centre.
CENTRE = "C"
GUARDS_AND_FORWARDS = ("PG", "SG", "SF", "PF")
POSITIONS = (*GUARDS_AND_FORWARDS, CENTRE)

# The statistics that describe a player's season.
FEATURES = tuple("""
    age g gs mp fg fga fg_pct fg3 fg3a fg2 fg2a efg_pct ft fta orb drb ast stl blk tov pf pts
    per_rating ts_pct fg3a_rate ft_rate orb_pct drb_pct trb_pct ast_pct stl_pct blk_pct tov_pct
    usg_pct ows dws ws_per_48 obpm dbpm bpm vorp
    """.split())
# Features excluded from clustering because they are highly correlated with another feature.
REDUNDANT_FEATURES = ("mp", "fg", "fga", "fg3a", "fg2a", "efg_pct", "ft", "pts", "bpm")
CANDIDATE_FEATURES = tuple(name for name in FEATURES if name not in REDUNDANT_FEATURES)

# Zero-based indices of `awards` and the four blank spacer columns in player_seasons.
FILLER_COLUMN_INDICES = (30, 44, 45, 50, 51)
# Zero-based indices of the per-game averages used to segment season_averages.
SEGMENT_FEATURE_INDICES = (1, 3, 11, 12, 14, 15, 16, 17, 18, 19, 20, 21, 22)

# Display headers of the shot tables.
SHOT_HEADERS = {
    "year": "Year",
    "team": "Team",
    "opponent": "Opponent",
    "player": "Player",
    "player_id": "Player ID",
    "game_id": "Game ID",
    "quarter": "Quarter",
    "u10_ft_fg2m": "Under 10 ft 2 Pt Makes",
    "u10_ft_fg2a": "Under 10 ft 2 Pt Attempts",
    "o10_ft_fg2m": "Over 10 ft 2 Pt Makes",
    "o10_ft_fg2a": "Over 10 ft 2 Pt Attempts",
    "fg3m": "3 Pt Makes",
    "fg3a": "3 Pt Attempts",
    "close_def_dist": "Closest Defender Distance",
    "shot_clock": "Shot Clock Remaining",
    "touch_time": "Touch Time",
    "dribble_range": "Dribbles",
    "labels_known": "Labels Known",
    "row_id": "Row ID",
    "shot_no": "Shot No",
    "attempt_type": "Attempt Type",
    "result": "Result",
}

# Display headers of the player statistics.
STAT_HEADERS = {
    "row_id": "Row ID",
    "player": "Player",
    "age": "Age",
    "team": "Team",
    "pos": "Pos",
    "g": "G",
    "gs": "GS",
    "mp": "MP",
    "fg": "FG",
    "fga": "FGA",
    "fg_pct": "FG%",
    "fg3": "3P",
    "fg3a": "3PA",
    "fg3_pct": "3P%",
    "fg2": "2P",
    "fg2a": "2PA",
    "fg2_pct": "2P%",
    "efg_pct": "eFG%",
    "ft": "FT",
    "fta": "FTA",
    "ft_pct": "FT%",
    "orb": "ORB",
    "drb": "DRB",
    "trb": "TRB",
    "ast": "AST",
    "stl": "STL",
    "blk": "BLK",
    "tov": "TOV",
    "pf": "PF",
    "pts": "PTS",
    "awards": "Awards",
    "year": "Year",
    "per_rating": "PER",
    "ts_pct": "TS%",
    "fg3a_rate": "3PAr",
    "ft_rate": "FTr",
    "orb_pct": "ORB%",
    "drb_pct": "DRB%",
    "trb_pct": "TRB%",
    "ast_pct": "AST%",
    "stl_pct": "STL%",
    "blk_pct": "BLK%",
    "tov_pct": "TOV%",
    "usg_pct": "USG%",
    "ows": "OWS",
    "dws": "DWS",
    "ws": "WS",
    "ws_per_48": "WS/48",
    "obpm": "OBPM",
    "dbpm": "DBPM",
    "bpm": "BPM",
    "vorp": "VORP",
}

# Base URL of player profile pages, and the CSS class of the paragraphs containing the name.
PROFILE_URL = "https://stats.league.example/player/"
NAME_PARAGRAPH_CLASS = "PlayerSummary_playerNameText___MhqC"
