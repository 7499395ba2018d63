"""Run one corpus operator on a Parquet table, and write its result to a new Parquet folder."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from ledgersift.filesystem import StoragePath
from ledgersift.llm.chat import format_conversations
from ledgersift.llm.decontamination import ContaminationRule, drop_contaminated
from ledgersift.llm.jaccard_join import drop_near_duplicates
from ledgersift.llm.languages import identify_languages, train_language_model
from ledgersift.llm.link_tiles import SimilarityConfig
from ledgersift.llm.manifest import DEFAULT_HASH_FIELDS, Manifest, build_manifest
from ledgersift.llm.mixing import MixConfig, mix_documents
from ledgersift.llm.pii import learn_tagger, redact
from ledgersift.llm.quality import filter_by_quality, learn_quality_rules
from ledgersift.llm.ranking import RankingConfig, rank_documents
from ledgersift.llm.repeats import remove_repeats
from ledgersift.llm.revisits import resolve_revisits
from ledgersift.llm.term_index import build_term_index
from ledgersift.llm.token_counts import count_tokens, load_vocabulary
from ledgersift.llm.toxicity import train_toxicity_model, score_toxicity
from ledgersift.llm.warc import read_warc
from ledgersift.runtime import build_session

Job = Callable[[SparkSession, Namespace], DataFrame]


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    spark = spark or build_session(f"ledgersift {args.command}")
    # Fail fast: most operators run expensive jobs before the write would detect an existing path.
    if StoragePath(spark, args.out).exists():
        parser.error(f"{args.out} exists already")
    args.job(spark, args).write.parquet(args.out)


def _format_chats(spark: SparkSession, args: Namespace) -> DataFrame:
    """Render conversations as training text, with the spans to train on."""
    return format_conversations(
        spark.read.parquet(args.input), loss_roles=args.loss_roles
    )


def _remove_repeats(spark: SparkSession, args: Namespace) -> DataFrame:
    """Cut out every passage of 400 bytes or more that occurs twice."""
    return remove_repeats(spark.read.parquet(args.input))


def _mix(spark: SparkSession, args: Namespace) -> DataFrame:
    """Repeat and cut each source to its share of the words."""
    weights = dict(args.weights) or MixConfig.weights
    config = MixConfig(weights, args.scale, args.max_epochs, args.seed)
    return mix_documents(spark.read.parquet(args.input), config)


def _redact(spark: SparkSession, args: Namespace) -> DataFrame:
    """Replace personal data by placeholders."""
    documents = spark.read.parquet(args.input)
    return redact(documents, learn_tagger(documents))


def _resolve_revisits(spark: SparkSession, args: Namespace) -> DataFrame:
    """Read WARC files, and give each revisit the content that it stands for."""
    return resolve_revisits(read_warc(spark, args.input))


def _count_tokens(spark: SparkSession, args: Namespace) -> DataFrame:
    """Add each document's number of tokens."""
    vocabulary = load_vocabulary(args.vocabulary)
    return count_tokens(spark.read.parquet(args.input), vocabulary, merges=args.merges)


def _filter_quality(spark: SparkSession, args: Namespace) -> DataFrame:
    """Learn rejection rules from the labels, print them and keep the documents that pass."""
    documents = spark.read.parquet(args.input)
    rules = learn_quality_rules(documents, spark.read.parquet(args.labels))
    for rule in rules:
        print(f"reject if {rule}")
    return filter_by_quality(documents, rules)


def _deduplicate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Keep one document of each group of exact and near copies."""
    similarity = SimilarityConfig(args.width, args.threshold)
    return drop_near_duplicates(spark.read.parquet(args.input), similarity)


def _score_toxicity(spark: SparkSession, args: Namespace) -> DataFrame:
    """Learn from the labels, and add each document's probability of being toxic."""
    documents = spark.read.parquet(args.input)
    return score_toxicity(
        documents, train_toxicity_model(documents, spark.read.parquet(args.labels))
    )


def _decontaminate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Drop the documents that quote the benchmark."""
    documents, benchmark = map(spark.read.parquet, (args.input, args.benchmark))
    return drop_contaminated(
        documents, benchmark, ContaminationRule(args.window, args.slop)
    )


def _search(spark: SparkSession, args: Namespace) -> DataFrame:
    """Rank the documents for each query by BM25."""
    documents, queries = map(spark.read.parquet, (args.input, args.queries))
    return rank_documents(build_term_index(documents), queries, RankingConfig(args.top))


def _identify_languages(spark: SparkSession, args: Namespace) -> DataFrame:
    """Learn from the rows that have a language, and add each document's most probable one."""
    documents, examples = map(
        spark.read.parquet, (args.input, args.examples or args.input)
    )
    return identify_languages(documents, train_language_model(examples))


def _prove(spark: SparkSession, args: Namespace) -> DataFrame:
    """Store a Merkle manifest of the documents, print its root and give each row's proof."""
    manifest = build_manifest(
        spark.read.parquet(args.input), args.manifest, args.fields
    )
    print(f"root {manifest.root}")
    return manifest.proofs()


def _verify(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the rows in which the documents differ from a stored manifest."""
    return Manifest(spark, args.manifest).differences(spark.read.parquet(args.input))


def _parse_source_weight(argument: str) -> tuple[str, float]:
    source, weight = argument.rsplit("=", 1)
    return source, float(weight)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="python -m ledgersift.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(name: str, job: Job) -> Callable:
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument("input", help="file or folder to read")
        subparser.add_argument("out", help="new folder for the result")
        subparser.set_defaults(job=job)
        return subparser.add_argument

    add_option = add_command("format-chats", _format_chats)
    add_option(
        "--loss-roles",
        nargs="+",
        default=["assistant"],
        help="whose texts are trained on",
    )

    add_command("remove-repeats", _remove_repeats)

    add_option = add_command("mix", _mix)
    add_option(
        "--weights",
        nargs="+",
        type=_parse_source_weight,
        default=[],
        metavar="SOURCE=WEIGHT",
    )
    add_option(
        "--scale",
        type=float,
        default=MixConfig.scale,
        help="size of the mix, in corpora",
    )
    add_option(
        "--max-epochs",
        type=float,
        default=MixConfig.max_epochs,
        help="most passes over a source",
    )
    add_option("--seed", type=int, default=MixConfig.seed)

    add_command("redact", _redact)
    add_command("resolve-revisits", _resolve_revisits)

    add_option = add_command("count-tokens", _count_tokens)
    add_option("--vocabulary", required=True, help="local SentencePiece model file")
    add_option("--merges", action="store_true", help="also count by byte-pair merges")

    add_option = add_command("filter-quality", _filter_quality)
    add_option(
        "--labels", required=True, help="table of doc_id and the 0/1 column quality"
    )

    add_option = add_command("deduplicate", _deduplicate)
    add_option(
        "--width", type=int, default=SimilarityConfig.width, help="words in an n-gram"
    )
    add_option(
        "--threshold",
        type=float,
        default=SimilarityConfig.threshold,
        help="least Jaccard similarity",
    )

    add_option = add_command("score-toxicity", _score_toxicity)
    add_option(
        "--labels", required=True, help="table of doc_id and the 0/1 column toxic"
    )

    add_option = add_command("decontaminate", _decontaminate)
    add_option("--benchmark", required=True, help="table of item_id and text")
    add_option(
        "--window",
        type=int,
        default=ContaminationRule.window,
        help="words in a quotation",
    )
    add_option(
        "--slop",
        type=int,
        default=ContaminationRule.slop,
        help="other words allowed within it",
    )

    add_option = add_command("search", _search)
    add_option("--queries", required=True, help="table of item_id and text")
    add_option("--top", type=int, default=RankingConfig.top, help="documents per query")

    add_option = add_command("identify-languages", _identify_languages)
    add_option(
        "--examples",
        help="table of text and lang to learn from; the input if not given",
    )

    add_option = add_command("prove", _prove)
    add_option("--manifest", required=True, help="new folder for the manifest")
    add_option(
        "--fields",
        nargs="+",
        default=DEFAULT_HASH_FIELDS,
        help="the columns to vouch for",
    )

    add_option = add_command("verify", _verify)
    add_option("--manifest", required=True, help="folder that prove has written")
    return parser
