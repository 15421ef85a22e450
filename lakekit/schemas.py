"""Input and output schemas of the film lake.

Landed CSV exports are read as text and typed later; feed pages are read with a declared schema so that
undeclared fields (such as the now-playing ``dates`` window) cost nothing and malformed values become NULL.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Header of the movie CSV export, in file order, with the source's spelling of tituloPincipal.
MOVIE_CSV_COLUMNS = [
    "id", "tituloPincipal", "tituloOriginal", "anoLancamento", "tempoMinutos", "genero", "notaMedia",
    "numeroVotos", "generoArtista", "personagem", "nomeArtista", "anoNascimento", "anoFalecimento",
    "profissao", "titulosMaisConhecidos",
]

# Header of the series CSV export: as movies, with anoTermino after anoLancamento.
SERIES_CSV_COLUMNS = [
    "id", "tituloPincipal", "tituloOriginal", "anoLancamento", "anoTermino", "tempoMinutos", "genero",
    "notaMedia", "numeroVotos", "generoArtista", "personagem", "nomeArtista", "anoNascimento",
    "anoFalecimento", "profissao", "titulosMaisConhecidos",
]

# Columns typed as int by the trusted rule, and the one typed as double.
INT_COLUMNS = ["anoLancamento", "anoTermino", "tempoMinutos", "numeroVotos", "anoNascimento", "anoFalecimento"]
DOUBLE_COLUMNS = ["notaMedia"]

# List columns exploded into one row per item, per table.
MOVIE_LIST_COLUMNS = ["genero", "generoArtista", "profissao", "titulosMaisConhecidos"]
SERIES_LIST_COLUMNS = ["genero", "profissao", "titulosMaisConhecidos"]


def csv_text_schema(columns: list[str]) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType(), True) for c in columns])


FILM_FIELDS = [
    T.StructField("adult", T.BooleanType(), True),
    T.StructField("backdrop_path", T.StringType(), True),
    T.StructField("genre_ids", T.ArrayType(T.IntegerType(), True), True),
    T.StructField("id", T.IntegerType(), True),
    T.StructField("original_language", T.StringType(), True),
    T.StructField("original_title", T.StringType(), True),
    T.StructField("overview", T.StringType(), True),
    T.StructField("popularity", T.DoubleType(), True),
    T.StructField("poster_path", T.StringType(), True),
    T.StructField("release_date", T.StringType(), True),
    T.StructField("title", T.StringType(), True),
    T.StructField("video", T.BooleanType(), True),
    T.StructField("vote_average", T.DoubleType(), True),
    T.StructField("vote_count", T.IntegerType(), True),
]
FILM = T.StructType(FILM_FIELDS)

# Declared schema of one feed page (popular and now playing); other fields are ignored on read.
PAGE = T.StructType([
    T.StructField("page", T.IntegerType(), True),
    T.StructField("results", T.ArrayType(FILM, True), True),
    T.StructField("total_pages", T.IntegerType(), True),
    T.StructField("total_results", T.IntegerType(), True),
])

# Declared schema of a genre document.
GENRE_DOC = T.StructType([
    T.StructField("genres", T.ArrayType(T.StructType([
        T.StructField("id", T.IntegerType(), True),
        T.StructField("name", T.StringType(), True),
    ]), True), True),
])

# Output column order of the trusted feed tables.
TRUSTED_FEED_COLUMNS = [
    "adult", "backdrop_path", "id", "original_language", "original_title", "overview", "popularity",
    "poster_path", "release_date", "title", "video", "vote_average", "vote_count", "genre_id", "source_file",
    "ano_raw", "mes_raw", "dia_raw",
]

RAW_DATE_COLUMNS = ["ano_raw", "mes_raw", "dia_raw"]
