SELECT nodo AS servidor_nombre, grupo AS servidor_grupo FROM node_groups
