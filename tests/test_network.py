"""Compare the graph jobs with pure Python reference implementations."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from tests.helpers import assert_same_rows, run_reference_sql
from turnout.operators import network
from turnout.plans import interests, people
from turnout.sources.tables import SCHEMAS


def generate_edge_case_attendance() -> list[tuple]:
    """Generate attendance with dense clusters, a high-degree event, a chain and isolated pairs.

    Person and event IDs overlap, and some rows are duplicated.
    """
    rng = random.Random(3)
    cluster_offsets = [offset for offset in range(0, 100, 20) for _ in range(85)]
    edges = [
        (offset + rng.randrange(9), offset + rng.randrange(18))
        for offset in cluster_offsets
    ]
    edges += [(0, person) for person in [*range(1000, 1150), 21, 41]]
    edges += [(200 + n, 200 + n + step) for n in range(8) for step in (0, 1)] + [
        (200, 1)
    ]
    edges += [(900, 901), (901, 900)]
    rows = [
        (str(event), str(person), rng.choice(["Sam", None])) for event, person in edges
    ]
    return [
        *rows,
        ("60", None, "Sam"),
        ("80", None, "Sam"),
        ("999", None, None),
        ("", "", ""),
    ]


def build_adjacency(rows) -> dict[tuple, set[tuple]]:
    graph = defaultdict(set)
    for event, person, *_ in rows:
        if person is not None:
            graph["person", person].add(("event", event))
            graph["event", event].add(("person", person))
    return graph


def shortest_path_lengths(graph, source) -> dict[tuple, int]:
    distances, queue = {source: 0}, [source]
    for node in queue:
        for neighbour in graph[node].difference(distances):
            distances[neighbour] = distances[node] + 1
            queue.append(neighbour)
    return distances


def nearest_sources(graph, sources) -> list[tuple]:
    source_distances = defaultdict(list)
    for source in sources:
        for (kind, node), hops in shortest_path_lengths(
            graph, ("person", source)
        ).items():
            if kind == "person":
                source_distances[node].append((hops // 2, source))
    return [
        (person, *min(candidates)) for person, candidates in source_distances.items()
    ]


@pytest.fixture
def attendance(frame):
    return frame(generate_edge_case_attendance(), SCHEMAS["attendance"])


@pytest.fixture
def graph():
    return build_adjacency(generate_edge_case_attendance())


def test_connected_components_match_bfs(attendance, graph):
    expected = []
    for node in [node for node in graph if node[0] == "person"]:
        component = shortest_path_lengths(graph, node)
        members = [node_id for kind, node_id in component if kind == "person"]
        expected.append(
            (node[1], min(members), len(members), len(component) - len(members))
        )
    assert_same_rows(network.attendee_components(attendance), expected)


def test_long_chain_is_one_component(frame):
    rows = [(f"e{n}", f"p{n + step}", None) for n in range(1000) for step in (0, 1)]
    actual = network.attendee_components(frame(rows, SCHEMAS["attendance"]))
    assert_same_rows(actual, [(f"p{n}", "p0", 1001, 1000) for n in range(1001)])


def test_influence_matches_pagerank(attendance, graph):
    scores = dict.fromkeys(graph, 1 / len(graph))
    for _ in range(20):
        contribs = {node: scores[node] / len(graph[node]) for node in graph}
        scores = {
            node: 0.15 / len(graph) + 0.85 * sum(map(contribs.get, graph[node]))
            for node in graph
        }
    expected = [(*node, len(graph[node]), scores[node]) for node in graph]
    assert_same_rows(network.attendee_influence(attendance), expected)


def test_core_matches_iterative_degree_pruning(attendance, graph):
    core, min_degree = set(graph), {"person": 3, "event": 5}
    while to_prune := {
        node for node in core if len(graph[node] & core) < min_degree[node[0]]
    }:
        core -= to_prune
    assert core
    expected = [(*node, len(graph[node] & core)) for node in core]
    assert_same_rows(network.attendance_core(attendance), expected)


def test_reach_matches_bfs(attendance, graph, frame):
    sources = frame([("3",), ("10",), ("10",), ("62",), (None,)], "id string")
    expected = nearest_sources(graph, ["3", "10", "62"])
    assert_same_rows(network.attendee_reach(sources, attendance), expected)


def test_reach_from_leaderboard_matches_bfs(spark, odd_dir):
    graph = build_adjacency(
        visit[::-1] for visit in run_reference_sql(odd_dir, "visits")
    )
    leaders = {row[2] for row in run_reference_sql(odd_dir, "attendee_leaderboard")} - {
        None
    }
    assert_same_rows(
        people.attendee_reach(spark, odd_dir), nearest_sources(graph, leaders)
    )


def test_tag_communities_match_label_propagation(spark, data_dir):
    adjacency = defaultdict(dict)
    for a, b, weight, _ in run_reference_sql(data_dir, "tag_cooccurrence"):
        adjacency[a][b] = adjacency[b][a] = weight

    def select_label(tag: str, labels: dict[str, str]) -> str:
        votes = Counter({labels[tag]: max(adjacency[tag].values())})
        for neighbour, weight in adjacency[tag].items():
            votes[labels[neighbour]] += weight
        return min(votes, key=lambda label: (-votes[label], label))

    labels = {tag: tag for tag in adjacency}
    for _ in range(10):
        labels = {tag: select_label(tag, labels) for tag in adjacency}
    sizes = Counter(labels.values())
    expected = [(tag, label, sizes[label]) for tag, label in labels.items()]
    assert_same_rows(interests.tag_communities(spark, data_dir), expected)


def test_campaign_selection_matches_greedy_max_coverage(spark, data_dir):
    matched_event_ids = {row[1] for row in run_reference_sql(data_dir, "search_events")}
    audiences_by_city = defaultdict(lambda: defaultdict(set))
    for person, event_id, city, _ in run_reference_sql(data_dir, "placed_visits"):
        if event_id in matched_event_ids:
            audiences_by_city[city][event_id].add(person)
    expected = []
    for city, audiences in audiences_by_city.items():
        covered = set()
        for rank in range(1, 11):
            best = min(
                audiences, key=lambda event: (-len(audiences[event] - covered), event)
            )
            if n_added := len(audiences[best] - covered):
                covered |= audiences[best]
                expected.append(
                    (city, rank, best, len(audiences[best]), n_added, len(covered))
                )
    assert expected
    assert_same_rows(people.pick_events_for_reach(spark, data_dir), expected)
