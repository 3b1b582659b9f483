"""Co-inventor network analysis: edges, connected components and centrality."""
