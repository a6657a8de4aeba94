"""Graph analysis of posting-provider links: repost detection, name matching and centrality."""
