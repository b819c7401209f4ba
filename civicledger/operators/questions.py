"""Triage of a question log: greeting, unsupported topic, out of domain or answerable.

What the warehouse can answer follows from what its records hold: a question is
in domain if one of its words begins like a word of a landed member's name.  A
question without such a word still counts if one of the six turns before it in
the conversation has one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicledger.functions import strip_outer_whitespace

# Members of the landed records that users ask about, and the two words for a record itself.
RECORD_MEMBERS = (
    "id_projeto_investimento situacao natureza_intervencao especie_intervencao organizacao_resp dt_cadastro "
    "desc_endereco populacao_beneficiada qtd_empregos_gerados repassadores tomadores executores areas_restricao "
    "no_municipio origem_geometria fornecedor_contrato modalidade_contrato vigencia_fim_contrato valor_global_contrato "
    "sistema_origem_empenho natureza_despesa credor liquidado percentual_execucao_fisica "
    "historico_situacao_investimento tipo_estudo_viabilidade obra construcao"
)
STEM = 5  # letters that decide; shorter words must be equal, but for a plural s
NOT_TOPICS = {"desc", "tipo", "resp", "origem", "global", "sistema", "areas"}

# Public matters that no landed table records: staff and pay, taxes and fines, materials in stock, traffic.
MISSING_TOPICS = ("servidor", "salario", "imposto", "multa", "estoque", "cimento", "transito", "pedagio")

# Words of courtesy in the languages of the log; a greeting consists of them alone.
COURTESIES = (
    "oi ola bom boa dia tarde noite obrigado obrigada hello hi good morning evening thanks thank you "
    "bonjour bonsoir salut merci hallo guten tag morgen danke hola buenos buenas dias tardes gracias"
).split()

HISTORY_TURNS = 6

_ACCENTED = "áàâãäåéèêëíìîïóòôõöúùûüçñýÿ"
_PLAIN = "aaaaaaeeeeiiiiooooouuuucnyy"


def stem(word: str) -> str:
    return word[:STEM]


TOPIC_STEMS = sorted(
    {stem(w) for w in RECORD_MEMBERS.replace("_", " ").split() if len(w) >= 4 and w not in NOT_TOPICS}
)
MISSING_STEMS = sorted(map(stem, MISSING_TOPICS))


def question_words(text: Column) -> Column:
    """Words of letters and digits in lower case without accents; none for null."""
    plain = F.regexp_replace(F.translate(F.lower(F.coalesce(text, F.lit(""))), _ACCENTED, _PLAIN), r"\p{M}", "")
    return F.filter(F.split(plain, r"[^\p{L}\p{N}]+"), lambda w: w != "")


def mentions(words: Column, stems: list[str]) -> Column:
    """Whether a word begins with one of the stems."""
    heads = F.transform(words, lambda w: F.substring(F.regexp_replace(w, r"^(.{3,4})s$", "$1"), 1, STEM))
    return F.arrays_overlap(heads, F.array(*map(F.lit, stems)))


def question_classify(conversations: DataFrame) -> DataFrame:
    """Category of every user turn: greeting, unsupported, out_of_domain or answerable.

    A turn of courtesies alone is a greeting.  Any other is unsupported if it
    names a topic without a table, answerable if it or one of the six turns
    before it is in domain, and else out of domain.  Earlier turns count by one
    flag each, so no texts are gathered.
    """
    before = Window.partitionBy("conv_id").orderBy("turn").rowsBetween(-HISTORY_TURNS, -1)
    turns = (
        conversations.select("conv_id", "turn", "role", "text", question_words(strip_outer_whitespace(F.col("text"))).alias("words"))
        .withColumn("in_domain", mentions(F.col("words"), TOPIC_STEMS))
        .withColumn("earlier", F.coalesce(F.max("in_domain").over(before), F.lit(False)))
        .filter(F.col("role") == "user")
    )
    courteous = (F.size("words") > 0) & (F.size(F.array_except("words", F.array(*map(F.lit, COURTESIES)))) == 0)
    category = (
        F.when(courteous, "greeting")
        .when(mentions(F.col("words"), MISSING_STEMS), "unsupported")
        .when((F.size("words") > 0) & (F.col("in_domain") | F.col("earlier")), "answerable")
        .otherwise("out_of_domain")
    )
    return turns.select("conv_id", "turn", "text", category.alias("category"))
