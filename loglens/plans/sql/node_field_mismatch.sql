SELECT line_id, node, node_repeated FROM entries WHERE node IS DISTINCT FROM node_repeated
