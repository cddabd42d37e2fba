SELECT annotation_path, root_folder, strlen(xml_text) AS size_bytes FROM ({annotation_tree})
